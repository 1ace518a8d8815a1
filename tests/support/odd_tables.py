"""Small synthetic input tables that cover edge cases.

The data is skewed: one user has a third of the slates, one slate is duplicated many times, and one
item appears in most histories. Text fields cover every kind of quote, whitespace and malformed
token that the formats allow.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from coldslate.defaults import EMBEDDING_DIM
from coldslate.ranking.settings import PRESETS
from coldslate.schemas import CATALOGUE, RAW_SLATES, column_names

VECTOR = pa.list_(pa.float32())
SLATE_SCHEMA = pa.schema(
    {
        name: pa.int64() if name == "slate_id" else pa.string()
        for name in column_names(RAW_SLATES)
    }
)
ARTICLE_SCHEMA = pa.schema(dict.fromkeys(column_names(CATALOGUE), pa.string()))

CATALOGUE_IDS = [f"N{i}" for i in range(1, 58)] + ["N-7", "n1", "N😀", "NＡ", "N1-0"]
UNKNOWN_IDS = ["N900", "N901", "N902"]

SUBCATEGORIES = [
    "world",
    "elections-2027-us",
    "World",
    "markets",
    "ž",
    'say"what',
    "null",
]

TITLES = [
    '"Unbalanced start',
    'Twelve" screens; "quoted" too',
    " outer  spaces ",
    "back\\slash at the end\\",
    '\\"',
    '""',
    '"',
    "#no comment",
    "non\xa0breaking 語 😀",
    "NULL",
    " ",
    "Plain words in a plain title",
]

EDGE_CASE_TIMES = [
    None,
    "unknown",
    "2023-09-27T05:25:57",
    "9/27/2023",
    "0/0/0000 0:00:00 AM",
    "2/30/2023 1:00:00 PM",
    "9/27/2023 13:00:00 PM",
    "9/27/2023 0:30:00 AM",
    "9/27/2023 1:05:58 pm",
    "9/27/2023 1:05:60 PM",
    " 9/27/2023 1:05:58 PM",
    "9/28/2023 12:00:00 AM",
    "09/28/2023 12:00:00 PM",
    "3/12/2023 2:30:00 AM",
]

EDGE_CASE_LINES = [
    "",
    "\t\t\t\t",
    "slate_id\tuser_id\tshown_at\thistory\timpressions",
    "12\tU1\t9/27/2023 1:05:58 PM",
    "13\tU1\t9/27/2023 1:05:58 PM\tN1\tN2-1\textra",
    "9223372036854775807\t\t\t\t",
    "9223372036854775808\tU1\t\tN1\tN2-1",
    "-5\tU1\t\tN1\tN2-1",
    "+5\tU1\t\tN1\tN2-1",
    " 5\tU1\t\tN1\tN2-1",
    "5.0\tU1\t\tN1\tN2-1",
    "٥\tU1\t\tN1\tN2-1",
    '000000000000000000000003\t"U1\tunknown\t \t-1 --1 N1-0-1 N2-2',
]


def write_edge_case_tables(folder: Path) -> None:
    """Write all input tables to ``folder`` as Parquet."""
    rng = random.Random(7)
    articles = [_random_article(rng, item_id) for item_id in CATALOGUE_IDS]
    for i, field in enumerate(["category", "subcategory", "title"], start=50):
        articles[i] |= {"category": "news", field: None}
    article_updates = [
        *articles[48:53],
        articles[0] | {"title": articles[0]["title"] + " "},
        articles[1] | {"category": None},
        _random_article(rng, UNKNOWN_IDS[0]),
        dict.fromkeys(articles[0]) | {"item_id": UNKNOWN_IDS[1]},
    ]
    lines = [_to_tsv_line(row) for row in edge_case_slates(rng, 30)]
    tables = {
        "articles": pa.Table.from_pylist(articles, ARTICLE_SCHEMA),
        "articles_later": pa.Table.from_pylist(article_updates, ARTICLE_SCHEMA),
        "slates_train": pa.Table.from_pylist(edge_case_slates(rng, 240), SLATE_SCHEMA),
        "slates_test": pa.Table.from_pylist(edge_case_slates(rng, 150), SLATE_SCHEMA),
        "slate_lines": pa.table(
            {
                "line_id": range(len(lines + EDGE_CASE_LINES)),
                "raw_line": lines + EDGE_CASE_LINES,
            }
        ),
        "trial_scores": _trial_scores(rng),
        "trial_lists": _trial_lists(rng),
        **_weights(np.random.default_rng(7)),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def write_raw_text(input_folder: str, name: str, output_folder: Path) -> str:
    """Write an input table as a headerless, unquoted TSV file and return its path."""
    rows = pq.read_table(f"{input_folder}/{name}.parquet").to_pylist()
    path = output_folder / f"{name}.tsv"
    path.write_text("".join(_to_tsv_line(row) + "\n" for row in rows), encoding="utf-8")
    return str(path)


def edge_case_slates(rng: random.Random, num_slates: int) -> list[dict]:
    """Generate raw slates in random order, including duplicates."""
    slates = [
        {
            "slate_id": slate_id,
            "user_id": _random_user_id(rng) if rng.random() > 0.04 else None,
            "shown_at": _random_time(rng),
            "history": _random_history(rng),
            "impressions": _random_impressions(rng),
        }
        for slate_id in range(1, num_slates + 1)
    ]
    for slate, size in zip(slates, (48, 49, 50, 3000)):
        slate |= {
            "history": " ".join(["N1"] * size),
            "impressions": "N1-1 N1-0",
            "shown_at": "?",
        }
    slates += [slates[9]] * (num_slates // 2) + rng.sample(slates, 10)
    rng.shuffle(slates)
    return slates


def _to_tsv_line(row: dict) -> str:
    return "\t".join("" if value is None else str(value) for value in row.values())


def _random_article(rng: random.Random, item_id: str) -> dict:
    categories = ["news"] * 5 + ["sports", "sports", "money", "News"]
    return {
        "item_id": item_id,
        "category": {"N1": "news", "N57": "never-shown"}.get(
            item_id, rng.choice(categories)
        ),
        "subcategory": rng.choice(SUBCATEGORIES),
        "title": rng.choice(TITLES),
        "abstract": rng.choice([None, "word " * 3000, *TITLES]),
        "url": f"https://paper.example/{item_id}",
        "title_entities": rng.choice(
            ["[]", '[{"label": "A \\"b\\""}]', '[{"label": "cut']
        ),
        "abstract_entities": rng.choice([None, "[]", '"']),
    }


def _random_user_id(rng: random.Random) -> str:
    return "U7" if rng.random() < 1 / 3 else f"U{rng.randrange(60)}"


def _random_item_id(rng: random.Random) -> str:
    item_id = "N1" if rng.random() < 0.2 else rng.choice(CATALOGUE_IDS + UNKNOWN_IDS)
    return item_id if item_id != "N57" else "N2"


def _random_time(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMES)
    day = rng.choice(["9/29", "09/30", "10/1", "10/02"])
    return f"{day}/2023 {rng.randint(1, 12)}:00:00 {rng.choice('AP')}M"


def _random_history(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, " ", "N900", "N1\xa0N2"])
    ids = [_random_item_id(rng) for _ in range(rng.randint(1, 9))]
    return rng.choice(["", " "]) + rng.choice([" ", " ", "  ", "\f"]).join(ids)


def _random_impressions(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice([None, "  ", "-1 N1"])
    suffixes = ["-0"] * 12 + ["-1"] * 5 + ["", "-", "-2", "-x", "-01"]
    return "  ".join(
        _random_item_id(rng) + rng.choice(suffixes) for _ in range(rng.randint(1, 8))
    )


def _trial_scores(rng: random.Random) -> pa.Table:
    """Generate scores with ties, a very narrow range, and a model that only scores non-clicks."""
    impressions = []
    for slate_id in range(2**33, 2**33 + 101):
        slate = {
            "user_id": _random_user_id(rng),
            "logged_at": datetime(2023, 3, 12, 1)
            + timedelta(seconds=rng.uniform(0, 10_800)),
            "history": _random_history(rng),
        }
        for pos in range(rng.randint(1, 6)):
            click = int(rng.random() < 0.3)
            scores = {
                "pred_control": rng.choice(
                    [None, 0, 0.25, 0.5, 1, 100 / 199, rng.random()]
                ),
                "pred_topical": 0.5 + 1e-5 * (rng.random() + click / 2 - 0.5),
                "pred_dense": None if click else rng.random(),
            }
            key = {"slate_id": slate_id, "pos": pos}
            impressions.append(
                key | slate | {"item_id": _random_item_id(rng), "click": click} | scores
            )
    impressions += [impressions[3]] * 150
    rng.shuffle(impressions)
    table = pa.Table.from_pylist(impressions)
    downcasts = {"pos": pa.int32(), "click": pa.int32()} | dict.fromkeys(
        scores, pa.float32()
    )
    return table.cast(
        pa.schema({f.name: downcasts.get(f.name, f.type) for f in table.schema})
    )


def _trial_lists(rng: random.Random) -> pa.Table:
    """Generate recommendation lists for three models: varied, constant, and null or empty."""
    records = []
    for user_id in [f"U{i}" for i in range(70)]:
        random_ids = [_random_item_id(rng) for _ in range(rng.choice([0, 1, 7, 20]))]
        by_model = {
            "control": random_ids,
            "topical": CATALOGUE_IDS[:7],
            "dense": rng.choice([None, []]),
        }
        records += [
            {"user_id": user_id, "model": m, "item_ids": ids}
            for m, ids in by_model.items()
        ]
    return pa.Table.from_pylist(records + records[:30])


def _weights(rng: np.random.Generator) -> dict[str, pa.Table]:
    """Generate pretrained vectors and ranker weights, omitting some items and subcategories."""

    def random_vectors(count: int, width: int, scale: float = 0.3) -> list[np.ndarray]:
        return list(rng.normal(0, scale, (count, width)).astype(np.float32))

    layers, items = [], []
    for model, settings in PRESETS.items():
        for tensor, (height, width) in settings.tensor_shapes().items():
            for row_no, row in enumerate(
                random_vectors(height, width, 0.7 / np.sqrt(height))
            ):
                weights = abs(row) + 0.5 if tensor.endswith("_var") else row
                layers.append((model, tensor, row_no, weights))
        known_ids = CATALOGUE_IDS[:20] + CATALOGUE_IDS[28:]
        items += zip(
            known_ids,
            [model] * len(known_ids),
            random_vectors(len(known_ids), settings.item_width),
        )

    embedded_ids = CATALOGUE_IDS[:40] + CATALOGUE_IDS[48:] + UNKNOWN_IDS[:1]
    embeddings = random_vectors(len(embedded_ids), EMBEDDING_DIM)
    embeddings[2] = embeddings[3] = np.zeros(EMBEDDING_DIM, np.float32)
    embeddings[4], embeddings[5] = embeddings[6], embeddings[7] * 1e-20
    subcategories = SUBCATEGORIES[:-1]
    string_type = pa.string()
    return {
        "pretrained_vectors": _table(
            zip(embedded_ids, embeddings), item_id=string_type, embedding=VECTOR
        ),
        "ranker_layers": _table(
            reversed(layers),
            model=string_type,
            tensor=string_type,
            row_no=pa.int32(),
            weights=VECTOR,
        ),
        "ranker_item_weights": _table(
            items, item_id=string_type, model=string_type, weights=VECTOR
        ),
        "ranker_subcategory_weights": _table(
            zip(subcategories, random_vectors(len(subcategories), 16)),
            subcategory=string_type,
            weights=VECTOR,
        ),
    }


def _table(rows, **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
