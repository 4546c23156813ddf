"""A small catalogue of mostly edge-case rows, skewed so that one key accounts for a third of each table.

All data is synthetic, including the malformed lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscout.sources.delimited import LABELS, PRODUCTS, QUERIES
from shelfscout.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
WORDS = "navy velvet couch oak table lamp red wool rug brass hook pine shelf 42 glass vase".split()
PRODUCT_IDS = [-7, 0, *range(1, 58), 2**40, 2**63 - 1]
QUERY_IDS = [-3, 0, *range(1, 22), 2**35]
CLASSES = ["Sofa", "SOFA", "sofa ", "Table", "Lamp", "", None]
CATEGORIES = [
    "Living / Seats",
    "Living/Seats/ Sofa",
    " / Living // Tables /",
    "living",
    "",
    " / ",
    "Café / Décor",
    None,
]
FEATURES = [
    "material:oak",
    " Material : OAK |x",
    "a|material:oak:dark",
    "||material:pine|material:oak",
    "oak",
    "",
    None,
]
LABEL_TEXTS = [
    "Exact",
    "EXACT",
    "Partial",
    "partial",
    "Irrelevant",
    "Irrelevant",
    " exact",
    "Unsure",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "??",
    "диван",
    "zzz qqq",
    "CAFÉ-oak table",
    "🛋 couch",
    "Navy, VELVET couch!",
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

FEED = [
    (
        PRODUCTS,
        [
            PRODUCTS.header,
            "1\toak table\tTable\tLiving / Tables\tA red oak table\tmaterial:oak\t12.0\t4.5\t3",
            '"2"\t"42"" rug"\t""\t\t"wool\trug"\t\t"1e2"\t.5\t-0.',
            '3\t42" shelf\tShelf\t\tpine "shelf"\t\t\t\t',
            '4\tlamp\tLamp\t\t"brass lamp',
            "",
            '5\t""hook""\tinside the quotes',
            'the end"\tmaterial:brass\t1\t2\t3',
            "",
            " \t ",
            "abc\tnavy couch\t\t\t\t\tn/a\t1..2\tNaN",
            "9223372036854775808\ttoo large\t\t\t\t\t\t\t",
            "6\tshort",
            "7\t\t\t\t\t\t\t\t\textra",
            "1\t\t\t\t  glass vase \t\t\t\t",
            '8\tопен\t\t\t"never closed',
            "9\tswallowed\t\t\t\t\t\t\t",
        ],
    ),
    (
        PRODUCTS,
        [
            PRODUCTS.header.replace("category hierarchy", "category_hierarchy"),
            "10\trefused",
            "",
        ],
    ),
    (PRODUCTS, [PRODUCTS.header]),
    (
        QUERIES,
        [
            QUERIES.header,
            "1\toak table\tTable",
            "2\t wool RUG \t",
            '3\t"navy\tcouch"\tSofa',
            "1\tlamp\t",
            "x\t\t",
            "4",
        ],
    ),
    (QUERIES, ["", QUERIES.header, "5\tlate header\t"]),
    (QUERIES, ["6\tno header\t"]),
    (
        LABELS,
        [
            LABELS.header,
            *["1\t1\t1\tExact"] * 9,
            "2\t2\t2\tPARTIAL",
            "3\t3\t3\t exact",
            "4.0\t+1\t002\tpartial",
            "\t\t\tExact",
        ],
    ),
    (
        LABELS,
        [
            LABELS.header,
            '5\t"2"\t"1"\t"Exact"\tmore',
            "6\t1\t1",
            "7\t1\tnone\tExact",
            LABELS.header,
            "8\t3\t99\tExact",
        ],
    ),
    (LABELS, ["id\tproduct_id\tquery_id\tlabel", "9\t1\t2\tExact"]),
    (LABELS, [LABELS.header + " "]),
]


def write(
    data_dir: Path, seed: int = 0, empty: tuple[str, ...] = (), learnable: bool = False
) -> str:
    """Write all tables to ``data_dir`` as Parquet; those named in ``empty`` have no rows.

    Edge-case rows are labelled at random. ``learnable`` adds rows whose labels follow a rule.
    """
    learnable_rows = _generate_learnable_rows(random.Random(seed)) if learnable else {}
    for name, edge_case_rows in _generate_tables(random.Random(seed)).items():
        rows = edge_case_rows + learnable_rows.get(name, [])
        schema = pa.schema(
            [
                (column.split()[0], ARROW_TYPES[column.split()[1]])
                for column in SCHEMAS[name].split(", ")
            ]
        )
        records = (
            [] if name in empty else [dict(zip(schema.names, row)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def _generate_learnable_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate vectors and judgments in which query-product pairs from the same cluster are labelled Exact.

    The first 16 dimensions identify the cluster; the rest are noise.
    """
    centroids = [[rng.choice([-0.17, 0.17]) for _ in range(16)] for _ in range(4)]
    query_ids = range(1000, 1080)
    product_ids = range(1000, 1200)

    def make_vector_rows(ids: range) -> list[tuple]:
        return [
            (row_id, centroids[row_id % 4] + [rng.gauss(0, 0.15) for _ in range(48)])
            for row_id in ids
        ]

    def make_judgment(judgment_id: int) -> tuple:
        query_id = rng.choice(query_ids)
        product_id = rng.choice(product_ids)
        return (
            judgment_id,
            query_id,
            product_id,
            "Exact" if query_id % 4 == product_id % 4 else "Irrelevant",
        )

    return {
        "query_vectors": make_vector_rows(query_ids),
        "product_vectors": make_vector_rows(product_ids),
        "judgments": list(map(make_judgment, range(1000, 5000))),
    }


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_vector(dim: int = 64) -> list[float]:
        return [rng.randint(-500, 700) / 4096 for _ in range(dim)]

    def random_text() -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.3
            else " ".join(rng.sample(WORDS, rng.randint(1, 6)))
        )

    def skewed_choice(values: list):
        return values[3] if rng.random() < 1 / 3 else rng.choice(values)

    def random_time() -> datetime:
        return datetime(2024, 3, 30, 22) + timedelta(minutes=30 * rng.randrange(12))

    def make_vector_rows(ids: list[int]) -> list[tuple]:
        shared_vector = random_vector()
        edge_cases = [
            None,
            [],
            [0.0] * 64,
            [-0.0] * 64,
            random_vector(32),
            random_vector(65),
            *(
                random_vector(63) + [invalid_value]
                for invalid_value in (None, NAN, -INF)
            ),
        ]
        valid_vectors = [
            shared_vector if rng.random() < 1 / 3 else random_vector()
            for _ in ids[len(edge_cases) :]
        ]
        return list(zip(ids, valid_vectors + edge_cases))

    def make_product(product_id: int | None) -> tuple:
        ratings = (
            rng.choice([9.0, 10.0, 50.0, 50.0, NAN, None]),
            rng.choice([3.5, 4.0, 5.0, 5.0, NAN, None]),
            1.0,
        )
        description = (
            "oak table lamp"
            if rng.random() < 1 / 3
            else rng.choice([random_text(), random_text(), None])
        )
        return (
            product_id,
            random_text(),
            rng.choice(CLASSES),
            rng.choice(CATEGORIES),
            description,
            rng.choice(FEATURES),
            *ratings,
        )

    def make_update(update_id: int) -> tuple:
        withdrawn = rng.random() < 0.3
        listing = (
            (None, None)
            if withdrawn or rng.random() < 0.1
            else (random_text(), rng.choice([random_text(), None]))
        )
        return (
            update_id,
            skewed_choice([*PRODUCT_IDS[:12], 900, 901, 902, 903, None]),
            random_time(),
            random_time(),
            withdrawn,
            *listing,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[:5] + rows[:2], len(rows) + 7)

    judgments = [
        (
            rng.choice([judgment_id, 5, None]),
            skewed_choice([*QUERY_IDS, 77, None]),
            skewed_choice([*PRODUCT_IDS, 777, None]),
            rng.choice(LABEL_TEXTS),
        )
        for judgment_id in range(900)
    ]
    requests = [
        (
            request_id,
            rng.choice([random_time(), random_time(), None]),
            random_time(),
            skewed_choice([random_text(), random_text(), random_text(), "oak lamp"]),
        )
        for request_id in range(80)
    ]
    return {
        "products": add_duplicates(
            [
                *map(make_product, [*PRODUCT_IDS, None, None, *[2] * 20, 3, 4]),
                (70, *[None] * 8),
            ]
        ),
        "search_queries": add_duplicates(
            [
                (query_id, random_text(), rng.choice(CLASSES))
                for query_id in [*QUERY_IDS, None, 1, 1, 2, 55]
            ]
        ),
        "judgments": add_duplicates(judgments),
        "feed_lines": [
            (file_id, line_no, file_spec.file_name, line)
            for file_id, (file_spec, lines) in enumerate(FEED)
            for line_no, line in enumerate(lines, start=1)
        ][::-1],
        "product_vectors": make_vector_rows(
            [777, *PRODUCT_IDS[-2:], *PRODUCT_IDS[:50]]
        ),
        "query_vectors": make_vector_rows([77, *QUERY_IDS[-1:], *QUERY_IDS[:-2]]),
        "token_vectors": [
            (word, random_vector(48), random_vector(24) if len(word) != 4 else None)
            for word in WORDS
        ],
        "dimension_weights": [
            (dim, rng.choice([-0.5, 0.0, 0.3, 1.0, 1.7, 2.5]))
            for dim in [-1, *range(3, 66)]
        ],
        "product_updates": add_duplicates(list(map(make_update, range(60)))),
        "search_requests": add_duplicates(requests),
    }
