"""Generate a directory of small tables covering edge cases.

All data is synthetic, including the deliberately corrupt files and documents.
"""

import json
import zipfile

from mensario.conventions import PERIOD_COLUMN, RECIPE
from mensario.settings import CHUNK_BYTES, CHUNK_LINES, PART_BYTES
from tests.support.builders import (
    PortalBuilder,
    day,
    digest,
    make_workbook,
    make_workbook_from_xml,
    make_zip,
)

# These session options force any file longer than a few lines through the large-file code path.
TINY_CHUNKS = {CHUNK_LINES.name: 7, CHUNK_BYTES.name: 48, PART_BYTES.name: 64}

SIMPLE_CSV = b"cid;valor\r\n01234;10\r\n00987;20\r\n"
GIB = 1024**3

TEXTS = [
    SIMPLE_CSV,
    b"",
    b"\n\r\n\n",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\r\n\r\na,b\n1,2",
    b"\xef\xbb\xbf\n\xef\xbb\xbf\nx\n",
    b'\xef\xbb\xbf"a";"b"\n"1";"2"\n',
    b"\xef\xbb\xbfa;b\n\xe7;\x80\n",
    b"a;b\n" + b"1;2\n" * 20 + b"\xe9;\x96\x81\n",
    b"a;b\n\xc3\x81;1\n" + b"1;2\n" * 9 + b"\xe9;\x80\n",
    b"only;header",
    b"a\tb\tc\n1\t\t\n\t\n2\n \n",
    b"a|b\nx\\|\\y\nNA|null\n1,5|2;5\n",
    b"a;b\n1\r2;3\r\r\n4;5\r",
    b'a;b\n"x;y";"say ""hi"""\n"";""""\nm"i;d"dle;"q"r\n"a""";" b "\n"l"m"r";x""y\n',
    b'"two\nlines";b\n1;"' + b"more\r\n\n" * 12 + b'end"\n"c\n";"\nd"\n2;3\n',
    b"a;b\n" + b"".join(b'%d;"x\ny"\n' % n for n in range(15)),
    b'a;b\n1;"never closed\n2;3\n',
    b"a;b\n" + b"1;2\n" * 15 + b"1;2;\n",
    b"Report of the month\na;b;c\n1;2;3\n",
    b'a;b\n"w\nx";\xe7;3\n1\n',
    b"a;;a;A;;a;b.c;`d`\n1;2;3;4;5;6;7;8\n",
    b"a;a;a.1;periodo_referencia;Unnamed: 5;;a\n1;2;3;4\n",
    b'a;b\n1;"' + b"long ;" * 20_000 + b'"\n' + b"z" * 100_000 + b";2\n",
    "nome;𝔘\né;e\u0301\n😀;\x00\u2028\x85\n".encode(),
    b"<html><body>Service unavailable</body></html>\n",
    b"\n" * 20 + b"late;header\n1;2\n" + b"\n" * 20 + b"3;4\n",
    b"PK\n\x03\x04\n",
]

ARCHIVES = [
    make_zip(
        {
            "leia.txt": "x",
            "dir/D.CSV": b"a,b\n\xe7,\x80\n" + b'"1\n2",3\n' * 20,
            "e.csv": "z",
        }
    ),
    make_zip({"only.txt": "x"}),
    make_zip({"d.csv": ""}),
    make_zip({"d.csv": 'a;b\n"1;2\n'}),
    make_zip({"d.csv": "a;b\n1;2;3\n"}),
    make_zip({"d.csv": b"\xef\xbb\xbfa|b\r\n01|\r\n"}),
    make_zip({"d.csv": b"PK\x03\x04;b\n1;2\n"}),
    make_zip({"d.csv": SIMPLE_CSV})[:-30],
    make_zip({"d.csv": SIMPLE_CSV * 30})[:45]
    + b"\x00\x01"
    + make_zip({"d.csv": SIMPLE_CSV * 30})[47:],
    make_zip({"d.csv": SIMPLE_CSV * 30}, zipfile.ZIP_BZIP2).replace(
        b"1AY&SY", b"broken"
    ),
    b"PK\x03\x04",
    make_zip({"xl/workbook.xml": "<workbook/>", "d.csv": SIMPLE_CSV}),
    make_workbook(
        [
            ["Banner"],
            [],
            ["a", None, "c"],
            ["007", 1.50, 'x,,,"\ny'],
            [],
            [None, ""],
            ["1"],
        ]
    ),
    make_workbook(
        [[None, "b", "b"], [" s ", "é&<", 3]] + [["a,b,c,d,e,f,g,h"]] * 9, shared=False
    ),
    make_workbook([[f"c{n}" for n in range(30)], [None] * 29 + [5]]),
    make_workbook([["a", "b"], [1, 2, 3]]),
    make_workbook([["a", "b"]]),
    make_workbook([["only"], ["banner"]]),
    make_workbook_from_xml(
        '<row><c r="A1" t="s"><v>4</v></c><c r="B1"><v>1</v></c></row>', ""
    ),
    make_workbook_from_xml("<row><c>"),
]


def write_edge_case_tables(output_dir):
    portal = PortalBuilder("texts", "packed", "state", "state-2", "ç ã:*", "idle")
    portal.add("dataset_families", "untitled", None, ["untitled-pkg", "texts-extra"])
    for family, contents in (("texts", TEXTS), ("packed", ARCHIVES)):
        for n, content in enumerate(contents):
            key = f"{family}/{2026 - (n + 4) // 12}-{12 - (n + 4) % 12:02d}"
            declared = ["CSV", " zip ", None, " ", "XLSX"][n % 5]
            portal.month(
                key, content, cached=n % 7 != 3, listed=1 + n % 4, declared=declared
            )
    _add_claims(portal)
    _add_state(portal)
    _add_published_rows(portal)
    _add_documents(portal)
    _add_requests(portal)
    _add_editions(portal)
    return portal.write(output_dir)


def _add_claims(portal):
    portal.month(
        "ç ã:*/2026-05", b"a;b\n1;1\n", listed=5, id="z", name="Edição março de 2025"
    )
    portal.month("ç ã:*/2026-05", b"a;b\n2;2\n", listed=6, id="a", name="_1/2 [x] 100%")
    portal.month("ç ã:*/2026-05", b"a;b\n3;3\n", listed=6, id="B", name="MAI-2026")
    portal.rows["catalog_resources"] += portal.rows["catalog_resources"][-3:]
    portal.month(
        "ç ã:*/2025-11",
        SIMPLE_CSV,
        url="https://portal.test/v1.2/PEND_112025?v=1.2&p=/x",
    )
    portal.month("ç ã:*/2026-06", url="https://portal.test/packed/D_202605.csv")
    portal.month("ç ã:*/2026-07", url="no-slash_1202607_209913_202607.")
    portal.month("ç ã:*/2026-08", url="no-slash_1202607_209913_202607.")
    portal.month("texts/", b"glossary", name="Glossário")
    portal.month("stranger/2026-01", SIMPLE_CSV)
    portal.file("files/texts/renamed.csv.tmp", b"a;b\n1")
    portal.add("source_lines", 5, 1, b"of;no\n")
    portal.add("source_lines", 5, 2, b"listed;file;at;all\n")
    for n in range(1, 13):
        portal.month(f"untitled/2025-{n:02d}", b"a\n1;2\n" if n <= 10 else SIMPLE_CSV)


def _add_state(portal):
    for n in range(1, 25):
        key = f"{'state' if n <= 12 else 'state-2'}/2026-{(n - 1) % 12 + 1:02d}"
        content = b"a;b\n%d;2\n" % n if n % 11 else b'a;b\n"%d\n' % n
        sha = digest(content)
        cache_name = portal.month(
            key, None if n in (8, 20) else content, cached=n % 3 > 0
        )
        if n % 4:
            recipe = None if n == 1 else "v0" if n % 5 == 0 else RECIPE
            counts = (
                {"rows": None, "columns": None} if n % 2 == 0 else {"columns": n % 9}
            )
            manifest_sha = sha if n % 7 > 1 else None
            portal.entry(key, manifest_sha, recipe=recipe, adopted=n % 2 == 0, **counts)
        if n % 6:
            listed_size = None if n == 4 else 0 if n == 2 else 99 if n == 5 else 100
            portal.build(
                key, sha, listed=listed_size, recipe="v0" if n == 15 else RECIPE
            )
        if n % 5:
            portal.add("repo_files", f"data/{key}.parquet", 100 + n % 2)
        if n % 8 == 0 or n < 4:
            portal.add("digest_registry", cache_name, [sha, "", "sha256:old"][n % 3])
    for n, size in enumerate([2 * GIB, GIB, GIB - 1, 1, 3 * GIB] + [0] * 27):
        portal.build(
            f"idle/{2020 + n // 12}-{n % 12 + 1:02d}", "s", size=size, listed=size
        )
    portal.build("state/2025-01", None)
    portal.build("state/2025-02", "s", size=None, listed=0)
    portal.build("stranger/2026-01", "s")
    for key in (
        "state",
        "state/",
        "state/2025-12/x",
        "stranger/2026-01",
        'q"\\u00C9/😀\x7f\t\x1f',
    ):
        portal.entry(key, "s", columns=40, size=None, adopted=True)
    portal.entry("untitled/2025-11", "s", rows=None, columns=2**31 - 1)
    portal.entry("untitled/2025-12", "s", rows=7, columns=None)
    portal.entry("ç ã:*/2026-07", "s", adopted=True)
    for path in (
        "README.md",
        "data/x.parquet",
        "data/state/a/b.parquet",
        "data/state/x.PARQUET",
    ):
        portal.add("repo_files", path, 1)
        portal.add("build_files", path, 1)
    portal.add("build_files", "data/state/2026-01.parquet.part", 5)
    portal.add("digest_registry", "texts/gone.csv", None)
    for period in (
        "2026-08",
        "2026-05",
        "1999-01",
        "rascunho",
        "",
        "a.parquet",
        "é",
        "Z",
    ):
        portal.add("repo_files", f"data/texts/{period}.parquet", 7)


def _add_published_rows(portal):
    columns = (PERIOD_COLUMN, "categoria", "valor")
    amounts = [
        "1.234,56",
        " -0,05 ",
        "1234,5",
        "12.34,56",
        "1,00\n",
        "\t1,00",
        "٣,00",
        "NA",
        None,
    ]
    amounts += [
        "999.999.999.999.999,99",
        "9" * 15 + ",99",
        "9" * 16 + ",00",
        "1.000" * 5 + ",00",
    ]
    codes = ["07", "7", "", None, "007", "0"]
    rows = [(codes[n % 6], amount) for n, amount in enumerate(amounts)]
    portal.published("state/2026-01", columns, *(("2026-01", *row) for row in rows))
    portal.published(
        "state/2026-02", columns[::-1], *((*row[::-1], "653") for row in rows)
    )
    portal.published("state/2026-03", columns[1:], *rows[1:2] * 3, ("12\n", None))
    portal.published(
        "state/2026-05", (*columns, "Valor"), *(("2026-04", *r, None) for r in rows)
    )
    portal.published(
        "state/2026-06", (PERIOD_COLUMN, "x"), (None, None), ("2026-06", None)
    )
    portal.published(
        "state/2026-07", ("b", "a", "😀"), ("2", "7", "😀"), ("2", "07", "\uffff")
    )
    portal.published(
        "texts/2026-08", ("valor", "cid"), *[("10", "01234")] * 2, ("20", "987")
    )
    portal.published("texts/rascunho", (), ())
    portal.published("untitled/2025-11", (PERIOD_COLUMN, "cid"), ("2025-11", "00987"))
    portal.published("untitled/2025-12", (PERIOD_COLUMN, "cid"), ("2025-12", "987"))
    portal.published("packed/2026-08", ("a",), ("1\n2",), ("ç",), (None,))
    portal.published("stranger/2026-01", columns, ("2026-01", "1", "1,00"))
    portal.published("state/a/b", columns, ("2026-01", "1", "1,00"))


def _add_documents(portal):
    def make_document(entries, version=1):
        return json.dumps({"entries": entries, "schema_version": version, "other": [1]})

    entry = {
        "source_sha256": "a",
        "conversion": "c",
        "rows": 2**40,
        "columns": 3,
        "built_at": "b",
    }
    bodies = [
        make_document(
            {"f/1": entry, "f/2": {}, "é/😀/x": {"adopted": True, "x": {}}, "f": entry}
        ),
        make_document(
            {"f/1": {**entry, "source_sha256": "b"}, "f/2": {"rows": None}, "f": {}}
        ),
        make_document(
            {
                "f/1": {**entry, "source_sha256": "b", "conversion": None},
                "f/2": {"rows": 0},
            }
        ),
        make_document({}, 1.0),
        make_document(
            {"F/1": {"source_sha256": "", "ROWS": 5, "parquet_bytes": 9}, "f/1": entry}
        ),
        *(
            make_document({"f/1": entry}, version)
            for version in ("1", 2, True, None, 1.5, [1])
        ),
        *(
            make_document({"f/1": entry, "f/2": bad_entry})
            for bad_entry in (None, "{}", [], 1)
        ),
        *(make_document(entries) for entries in ([], None, "{}")),
        *(
            make_document({"f/1": entry}) + suffix
            for suffix in (" \n", "x", "{}", ",1", "]", ",1] x")
        ),
        make_document({"f/1": entry})[:-5],
        "\ufeff" + make_document({}),
        "{'entries': {}, 'schema_version': 1}",
        f"[{make_document({})}]",
        *("null", '"text"', "{}", " ", "", None),
    ]
    for n, body in enumerate(bodies):
        store = "good" if n < 7 else "bad" if n > 18 else "mixed"
        saved_at = day(1 + n // 2)
        portal.add("state_documents", 100 - n, store, "manifest.json", saved_at, body)
        portal.add(
            "state_documents", 200 + n, store, "build-index.json", saved_at, body
        )


def _add_requests(portal):
    flags = ("push", "sample", "no_hub", "force", "reconcile", "prune")
    modes = [
        "",
        "push",
        "sample",
        "no_hub",
        "push force",
        "sample force",
        "force prune",
    ]
    conflicting_modes = [
        "no_hub push sample",
        "sample push",
        "reconcile no_hub",
        "prune sample",
    ]
    scopes = [
        (None, None, None),
        ([], [], 3),
        (["state-2", "texts", "state-2", "state"], None, 14),
        (["state", "packed"], ["2026-6", "2026-06", "2026-11", "2026-12", "2030-1"], 1),
        (None, ["2026-1", "2026-02"], -1),
        (["idle"], ["2026-01"], 0),
    ]
    invalid_scopes = [(["State"], ["x"], None), (["state", None], None, None)]
    invalid_scopes += [
        (None, [p], None)
        for p in ("2026-13", "2026-00", "2026-1\n", "٢٠٢٦-01", "", None)
    ]
    requests = [(mode, *scope) for mode in modes for scope in scopes]
    requests += [
        (mode, *scope) for mode in ("", *conflicting_modes) for scope in invalid_scopes
    ]
    for n, (mode, *scope) in enumerate(requests):
        options = (flag in mode.split() for flag in flags)
        portal.add("run_requests", n, day(1), *options, *scope, [None, 0, 7, -2][n % 4])


def _add_editions(portal):
    for n in range(1, 9):
        files = [("a", 5), ("b", None), ("c", 2)][: n % 4]
        portal.add("stored_editions", n, "builds", "state/2026-01", day(1), files)
    history = [
        ("builds", 1, "landed"),
        ("builds", 2, "landed"),
        ("builds", 1, "landed"),
        ("builds", 1, "landed"),
        ("builds", None, "landed"),
        ("builds", 3, "landed"),
        ("repository", 3, "landed"),
        ("builds", 4, "rejected"),
        ("builds", 2, "rejected"),
        ("builds", 5, None),
        ("builds", 6, "landed"),
        ("builds", 99, "landed"),
    ]
    for n, (store, edition_id, status) in enumerate(history):
        change_id = n % 3 - n // 3 * 10
        portal.add(
            "edition_changes",
            change_id,
            store,
            "k",
            edition_id,
            day(1 + n // 3),
            status,
        )
