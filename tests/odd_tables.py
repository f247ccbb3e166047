"""Small tables of awkward rows. All names, posts and damaged values are made up for the tests."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corvane.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_BOOKS = {
    1: [
        "THE TALE OF ORRA",
        "",
        "Mira Tolk met Upper",
        "Vesk",
        "Harbour",
        "Road men. Mira Tolk left! Did Osk Brel? Mira",
        "",
        "Tolk  Osk Brel and McNair Quist, ",
        "Émile Ån\u00a0Osk 漢字 3.14 e\u0301 Троло Мета...",
        "\tMira Tolk saw Osk Brel and Osk",
        "Brel.",
    ],
    2: ["Brel Osk", "and Mira Tolk with no end", "at all, says Orra O'Hara to Osk"],
    3: ["", "  "],
    -4: ["Brel ran. . . \U0001d400\U0001d41a", "Osk Brel.\x0bMira Tolk \U0001f642"],
}

_PLOT_LINES = [
    "1\tThe cat, cat dog action",
    "2\tdog   bird. ACTION action",
    "3\tbird fish\ta third field",
    "4\t",
    "",
    "no tab here",
    "\taction without an id",
    "2\tdog   bird. ACTION action",
    "5\tthe of a",
    "1\tRevised: ТРОЛО war\u00a0zone snake_case 42 x",
    "6 \tcat\x0bdog war",
    "7\tfish fish bird war",
]

_ROUTES = (
    "A>B A>B B>C C>A C>D D>E E>D E>E A>F B>A C>B A>C G>H H>I I>J J>K K>G K>A L>A M>N a>A A>D "
    "A>B A>B A>G2 A>H2 A>I2 F>G2"
).split()

_NAN, _INF = math.nan, math.inf

EDGE_CASE_ROWS = {
    "entity_model": [
        ("shape=xXX", 0, 2, 0),
        ("shape=XXx", 0, 0, 2),
        ("word=Orra", 1, 3, 3),
        ("word=-", 0, 0, 1),
        ("word=The", 2, 0, 0),
        ("prev=of", 0, -1, 1),
        ("prev=", 0, 0, 0),
        ("next=", 1, 0, 0),
    ],
    "labelled_passages": [
        (
            1,
            "Orra met Ana \t Bo, Orra Orra and a man of Éz.",
            ["Orra", "Orra", "Ana \t Bo", None],
        ),
        (4, "  The Sun of\u00a07- \U0001f642 of", ["Sun", "ana "]),
        (5, "", []),
        (6, None, ["Orra"]),
        (7, "Orra", None),
    ],
    "book_lines": [
        (book_id, 2 * i - 5 + i // 4, line)
        for book_id, lines in _BOOKS.items()
        for i, line in reversed(list(enumerate(lines)))
    ],
    "known_names": [("Osk", "person"), ("Osk Brel", None), ("Osk", None), ("", None)],
    "plot_lines": [
        (3 * i - 4, line) for i, line in reversed(list(enumerate(_PLOT_LINES)))
    ],
    "movie_lines": [
        ("1\tc\tZebra\t\t\t\t\t\t",),
        ('1\tc\t"Apple',),
        ("1\tc\t",),
        ("2\tc\tnull\t\t\t\t\t\t\textra",),
        ("2\tc\tnull\t\t\t\t\t\t\textra",),
        ("3\tc",),
        ("5\tc\tNA",),
        ("6\tc\tUnpadded",),
        ("\tc\tNo id",),
        ("",),
    ],
    "search_lines": list(
        zip(
            range(40, 0, -3),
            [
                "dog",
                " Action ",
                "the",
                "",
                "cat\tbird zzzz",
                "bird.",
                "dog",
                "a b",
                "fish fish war",
            ]
            + ["троло", "cat,dog", "zzzz yyyy", "The CAT"],
        )
    ),
    "stop_words": [("a",), ("of",), ("the",)],
    "flight_segments": [
        (
            src,
            f"{src} City, X{i % 2}",
            dst,
            f"{dst} City, X0",
            f"C{i % 3}",
            f"202{i % 2}",
        )
        + ("7", "1.00", " 17.00 ", "-3")
        for i, (src, dst) in enumerate(route.split(">") for route in _ROUTES)
    ]
    + [
        (None,) * 10,
        ("Z", None, None, "Nowhere", None, "20221", "Q4", "n/a", "1,204.00", ""),
        (None, "Lost", "Y", 'Say "Y"\n', "C0", " 2020", "07", "1.", ".5", "1e3"),
        ("N", "", None, None, "", "2020", "\t1", "NaN", "5\n", "٣"),
        ("A ", " A City", "", "Blank, \\", None, None, None, None, None, None),
    ],
    "tweets": [
        (
            str(i % 9),
            label,
            rating,
            airline,
            text,
            day and datetime(2022, 3, day, 23, 59, 59),
        )
        for i, (label, rating, airline, text, day) in enumerate(
            [
                (
                    "negative",
                    "negative",
                    "Air A",
                    "Lost bag at Gate Nine, Gate Nine!",
                    1,
                ),
                ("negative", "mixed", "Air A", "the WORST  delay", 1),
                ("positive", "positive", "Air A", 'great "crew"\r\nat Gate Nine', 2),
                ("positive", "negative", None, " great \\ flight\n", None),
                ("neutral", None, "Air B", "", 27),
                ("Neutral", "neutral", "Air B", "   ", 27),
                (None, "positive", "Air C", "great \U0001f642", 2),
                ("negative", "negative", None, None, 2),
                ("negative", "neutral", "Air B", '#delay\r\\"', None),
                (
                    "negative",
                    "negative",
                    "Air A",
                    "Lost bag at Gate Nine, Gate Nine!",
                    1,
                ),
                (None, None, "Air C", "GREAT \U0001f642", 3),
            ]
        )
    ],
    "price_bars": [
        (7 * i - 3, i % 3 + 1, date, open_price, 9.5, None, close_price, 1e7, ticker)
        for i, (ticker, date, open_price, close_price) in enumerate(
            [
                ("X", "2022-07-28", 1.0, 2.0),
                ("X", "2022-07-29", 2.0, 1.0),
                ("X", "2022-07-29", 2.0, 2.5),
                ("X", "2022-07-30", 3.0, 3.0),
                ("X", "2022-08-01", 0.0, 0.1 + 0.2),
                ("X", "2022-08-02", -1.0, -2.0),
                ("X", "2022-08-02", None, 1.0),
                ("x", "2021-02-30", 1.0, _NAN),
                ("", "07/04/2022", _NAN, None),
                (" Y,", "2022-7-04", 1.0, _INF),
                (" Y,", "2022-07-04 ", -_INF, 4.0),
                (" Y,", "", 4.0, 5.0),
                (None, "2022-07-04", 5.0, 4.0),
                ("Z", None, 1.0, 2.0),
                ("Z", None, 1.0, 2.0),
                (None, None, None, None),
            ]
        )
    ],
}


def build_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append rows to each named table in `data_dir` as one atomically written Parquet file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(name, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(part_file)
    return str(data_dir)
