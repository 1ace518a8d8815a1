"""Turn numbering and running totals for conversations of any length."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from coldslate.llm.frames import sanitised_text
from coldslate.operators.joins import join_table, rows_per_salt
from coldslate.operators.ordering import running_totals, window_totals
from coldslate.runtime import write_scratch_table


@dataclass(frozen=True)
class OrderedTurns:
    """Turns with their ``conv_id``, one-based position ``depth`` and conversation size ``n_turns``.

    Each ``short`` conversation is processed by a single task, while ``long`` ones, if any, are
    range-partitioned. ``conversations`` has one row per ``conv_id`` with its ``n_turns``.
    """

    short: DataFrame
    long: DataFrame | None
    conversations: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, *extra_cols: Column | str) -> "OrderedTurns":
        """Order rows of ``conv_id``, ``turn``, ``role`` and ``text``, retaining ``extra_cols``.

        Null roles and texts become empty, and rows with a null ``conv_id`` are dropped. Turns are
        ordered by ``turn`` (nulls first), then role and text. Duplicate rows are separate turns.
        Unless it is in ``extra_cols``, text is shuffled only for conversations that may have ties.
        """
        turns = turns.filter(isnotnull("conv_id")).select(
            col("conv_id").cast("long"),
            "turn",
            coalesce(col("role").cast("string"), lit("")).alias("role"),
            sanitised_text().alias("text"),
        )
        n_turns = count("*")
        conversations = turns.groupBy("conv_id").agg(
            n_turns.alias("n_turns"),
            (n_turns > count_distinct("turn")).alias("has_ties"),
            (n_turns > rows_per_salt(turns.sparkSession)).alias("is_long"),
        )
        conversations = write_scratch_table(conversations, "conversations")
        tied_or_long_df = conversations.filter("has_ties OR is_long").drop("n_turns")
        flagged_df = join_table(
            turns, tied_or_long_df, ["conv_id"], "left", salt_by="text"
        )

        tiebreaker = when(col("has_ties"), struct("role", "text")).alias("tie")
        is_long = coalesce("is_long", lit(False))
        short_df, long_df = (
            flagged_df.filter(condition).select(
                "conv_id", "turn", tiebreaker, *extra_cols
            )
            for condition in (~is_long, is_long)
        )
        split_turns = cls(
            short_df,
            None if tied_or_long_df.filter(is_long).isEmpty() else long_df,
            conversations,
        )
        counted_turns = split_turns.with_totals(["turn", "tie"], turns=lit(1))
        output_cols = short_df.drop("turn", "tie").columns
        return counted_turns._select(
            *output_cols, "turns_before + 1 AS depth", "turns_total AS n_turns"
        )

    def with_totals(
        self, order: Sequence[str] = ("depth",), **amounts: Column
    ) -> "OrderedTurns":
        """Add each amount, its exclusive running sum ``<name>_before`` and its ``<name>_total``."""
        amount_cols = list(amounts)
        partition_by = ["conv_id"]
        short_df = self.short.withColumns(amounts).withColumns(
            window_totals(amount_cols, partition_by, order)
        )
        long_df = self.long and running_totals(
            self.long.withColumns(amounts), partition_by, order, amount_cols
        )
        return replace(self, short=short_df, long=long_df)

    def rows(self) -> DataFrame:
        return self.short.unionByName(self.long) if self.long else self.short

    def _select(self, *expressions: str) -> "OrderedTurns":
        long_df = self.long and self.long.selectExpr(*expressions)
        return replace(self, short=self.short.selectExpr(*expressions), long=long_df)
