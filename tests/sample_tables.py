"""Small input tables with deliberately dirty data. All reviews, names and handles are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from cellarwork.columns import REVIEW_COLUMNS

TEXT_FIELDS = {name: pa.string() for name in REVIEW_COLUMNS}
TIMESTAMP_FIELDS = dict.fromkeys(
    ["received_at", "posted_at"], pa.timestamp("us", "UTC")
)
LEGACY_TEXT_FIELDS = {
    name: pa.string()
    for name in TEXT_FIELDS
    if not name.startswith(("title", "taster"))
}
SCHEMAS = {
    "raw_reviews": {"review_id": pa.int64(), **TEXT_FIELDS},
    "new_reviews": {"review_id": pa.int64(), **TIMESTAMP_FIELDS, **TEXT_FIELDS},
    "legacy_reviews": {
        "review_id": pa.int64(),
        **LEGACY_TEXT_FIELDS,
        "points": pa.int32(),
        "price": pa.float64(),
    },
    "review_exports": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "content": pa.string(),
    },
    "variety_synonyms": {"canonical": pa.string(), "aliases": pa.list_(pa.string())},
    "variety_colors": {"variety": pa.string(), "color": pa.string()},
    "stop_words": {"word": pa.string()},
    "taste_requests": {"request_id": pa.int64(), "description": pa.string()},
}

START = datetime(2030, 3, 1, 22, tzinfo=timezone.utc)
FLAVORS = "cherry plum oak lemon lime chalk smoke honey pepper violet".split()
NAMES = [
    None,
    "",
    "  ",
    "\t",
    " São  Paulo ",
    "SAO\u00a0PAULO",
    "Sa\u0303o Paulo",
    "Weiß’s “Œuvre” – Łąka—Ǽ",
    "Йошкар",
    "ガラ\nス",
    "İzmir",
]
VARIETIES = [
    "Shiraz",
    "SYRAH",
    "Red Blend",
    "Cabernet Blend",
    "a blend b Blend",
    "Twin",
    "Rosé",
]
SEARCH_QUERIES = ["Lemon, chalk", "CHALK lemon", "oak oak plum", "zzz", "", None]
NUMBERS = [
    *"85 88 90 92 95 87.5 +88 .5 5. 1e2 -3 0 -0.9 1,200 12,50 3000000000".split(),
    *"n/a 88-90 NaN Infinity 1e999 $20 12d 0x1p3 ８８".split(),
    " 90\t",
    "91\n",
    "\u00a091",
    "",
    None,
]


def make_review(review_id, **values):
    return {"review_id": review_id, **dict.fromkeys(REVIEW_COLUMNS), **values}


def make_timestamped_review(review_id, hours=0, **values):
    timestamp = START + timedelta(hours=hours)
    return {
        "received_at": timestamp,
        "posted_at": timestamp,
        **make_review(review_id, **values),
    }


def to_csv(records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def _random_values(rng):
    description = " ".join(
        rng.choices([*FLAVORS, "the", "and", "isn't", "rosé"], k=rng.randint(1, 9))
    )
    return {name: rng.choice(NAMES) for name in REVIEW_COLUMNS} | {
        "description": description
        + rng.choice([".", "", ', "so"\r\nsaid\\', "\r", " 🍷 42%"]),
        "variety": rng.choice([*VARIETIES, None, " "]),
        "points": rng.choice(NUMBERS[:5] * 6 + NUMBERS),
        "price": rng.choice(NUMBERS[:5] * 3 + NUMBERS),
    }


def make_edge_case_tables():
    rng = random.Random(7)
    base_rows = [_random_values(rng) for _ in range(130)]
    base_rows += [
        {"title": f"n{i}", "points": n, "price": n} for i, n in enumerate(NUMBERS)
    ]
    base_rows += [
        {"title": "t", "description": text}
        for text in ("Good.", "GOOD!", "Good", "Goodé")
    ]
    base_rows += [{}, {"title": "", "price": "9"}, {"description": "123 !! \u212a İ"}]
    base_rows += [{"title": "a||b", "winery": "c"}, {"title": "a", "winery": "b||c"}]
    base_rows += [{"title": "long", "description": "oak plum " * 5000 + "lime"}]
    base_rows += [
        {"title": f"same note {i}", "description": "lemon chalk"} for i in range(12)
    ]
    base_rows += [base_rows[0] | {"price": str(10 + i)} for i in range(60)]
    review_ids = rng.sample(range(-5, 1 << 40), len(base_rows))
    raw_reviews = [
        make_review(review_id, **row) for review_id, row in zip(review_ids, base_rows)
    ]

    incremental_rows = [_random_values(rng) for _ in range(25)] + base_rows[:5] + [{}]
    incremental_rows += [
        {"country": "Atlantis", "variety": "Novel", "description": "quince good oak"}
    ] * 2
    new_reviews = [
        make_timestamped_review(i, hours=5 * i, **row)
        for i, row in enumerate(incremental_rows)
    ]
    new_reviews[3]["posted_at"] = None
    new_reviews += new_reviews[2:6]

    prices = [float("nan"), float("inf"), 0.0, -1.0, None, 12.5, 30.0, 44.0]
    legacy_reviews = [
        {
            **row,
            "review_id": i,
            "points": rng.choice([None, 88]),
            "price": rng.choice(prices),
        }
        for i, row in enumerate(
            base_rows[:8] + incremental_rows[:20] + incremental_rows[:4]
        )
    ]

    records = [[row[name] for name in REVIEW_COLUMNS] for row in raw_reviews]
    csv_contents = [
        to_csv(
            [["", *REVIEW_COLUMNS], *[[i, *row] for i, row in enumerate(records[:90])]]
        ),
        to_csv([row[::-1] for row in [REVIEW_COLUMNS, *records[80:]]], "\r\n").rstrip(
            "\r\n"
        ),
        'index,title,Price,title,price\n\n1,first,2,second,3\r\n\r\n2,short\n3,a,b,c,d,e\n""\n \n',
        "country,price\n",
        "",
    ]
    return {
        "raw_reviews": raw_reviews,
        "new_reviews": new_reviews,
        "legacy_reviews": legacy_reviews,
        "review_exports": [
            {
                "file_id": 9 * 10 ** (3 * i),
                "file_name": f"../_{i}.csv",
                "content": content,
            }
            for i, content in enumerate(csv_contents)
        ],
        "variety_synonyms": [
            {"canonical": "syrah", "aliases": ["shiraz", "syrah", "twin"]},
            {
                "canonical": "cabernet sauvignon",
                "aliases": ["cabernet", "twin", "twin", None],
            },
            {"canonical": "rose", "aliases": []},
        ],
        "variety_colors": [
            {"variety": "syrah", "color": "red"},
            {"variety": "a b", "color": "white"},
            {"variety": "rose", "color": "pink"},
            {"variety": "red", "color": None},
        ],
        "stop_words": [{"word": word} for word in ("the", "and", "t", "isn't")],
        "taste_requests": [
            {"request_id": i, "description": text}
            for i, text in enumerate(SEARCH_QUERIES)
        ],
    }


def make_blank_tables():
    return {
        "raw_reviews": [make_review(1), make_review(2)],
        "new_reviews": [make_timestamped_review(1) | {"posted_at": None}],
        "legacy_reviews": [make_review(1)],
        "review_exports": [{"file_id": 1, "file_name": "a.csv", "content": "x\n1\n"}],
        "taste_requests": [{"request_id": 1, "description": "oak"}],
    }


def as_table(name, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write(output_dir, tables):
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            as_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
