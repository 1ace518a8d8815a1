"""A synthetic click log with a known signal: each user mostly reads and clicks one topic.

Half of the users have no news history, so their topic can only be inferred from side information.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from coldslate.schemas import CATALOGUE, RAW_SLATES
from tests.support.compare import make_dataframe

TOPICS = 4
ITEMS_PER_TOPIC = 10


def item_id(category: str, topic: int, index: int) -> str:
    return f"{category}_{topic}_{index}"


def topic_of(item: str) -> int:
    return int(item.split("_")[1])


def catalogue(spark: SparkSession) -> DataFrame:
    articles = [
        (
            item_id(category, topic, index),
            category,
            f"{category}{topic}",
            "Title",
            *[None] * 4,
        )
        for category in ("news", "sports")
        for topic in range(TOPICS)
        for index in range(ITEMS_PER_TOPIC)
    ]
    return make_dataframe(spark, articles, CATALOGUE)


def raw_slates(spark: SparkSession, num_slates: int, seed: int) -> DataFrame:
    rng = random.Random(seed)

    def sample_item(category: str, topic: int, topic_bias: float) -> str:
        topic = topic if rng.random() < topic_bias else rng.randrange(TOPICS)
        return item_id(category, topic, rng.randrange(ITEMS_PER_TOPIC))

    slates = []
    for slate_id in range(num_slates):
        topic, num_news = rng.randrange(TOPICS), rng.choice([0, 5])
        history = [
            sample_item(category, topic, 0.9)
            for category in ["sports"] * 6 + ["news"] * num_news
        ]
        shown_ids = [sample_item("news", topic, 0) for _ in range(6)]
        clicks = [
            rng.random() < (0.7 if topic_of(item) == topic else 0.05)
            for item in shown_ids
        ]
        impressions = " ".join(
            f"{item}-{click:d}" for item, click in zip(shown_ids, clicks)
        )
        rng.shuffle(history)
        shown_at = "10/1/2023 9:00:00 AM"
        slates.append(
            (slate_id, f"U{slate_id}", shown_at, " ".join(history), impressions)
        )
    return make_dataframe(spark, slates, RAW_SLATES)
