SELECT family_key, period, row_no,
       by_name['periodo_referencia'] AS periodo_referencia, by_name['matricula'] AS matricula,
       by_name['categoria'] AS categoria, by_name['municipio'] AS municipio,
       by_name['zona'] AS zona, by_name['valor'] AS valor, by_name['canal'] AS canal
FROM held_rows
