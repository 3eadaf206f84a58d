WITH amounts AS (
    SELECT family_key, period, coalesce(by_name['categoria'], '') AS categoria,
           trim(by_name['valor'], ' ') AS valor,
           CASE WHEN regexp_full_match(valor, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}')
                 AND length(regexp_replace(valor, '[^0-9]', '', 'g')) <= 17
                THEN TRY_CAST(translate(valor, ',.', '.') AS DECIMAL(38, 2)) END AS amount
    FROM held_rows
    WHERE list_has_all(names, ['categoria', 'valor'])
)
SELECT family_key, period, categoria, count(*) AS row_count, count(amount) AS valid_amounts,
       count(valor) FILTER (amount IS NULL) AS invalid_amounts, sum(amount) AS total_amount
FROM amounts
GROUP BY ALL
