"""Encoding of token ids as fixed-length model inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 512
INPUT_VECTOR_COLUMNS = ("input_ids", "segment_ids", "padding_mask")

# Segment id that left-padded models assign to padding tokens.
_LEFT_PADDING_SEGMENT = 4

_SPECIAL_TOKENS = {"padding_id": "[PAD]", "start_id": "[CLS]", "separator_id": "[SEP]"}


@dataclass(frozen=True)
class Encoding:
    """A model's input format: a start token, each text followed by a separator, and padding to ``max_length``."""

    max_length: int = MAX_LENGTH
    padding_id: int = 0
    start_id: int = 1
    separator_id: int = 2
    pad_left: bool = False

    def __post_init__(self):
        if self.max_length < 3:
            raise ValueError(
                "max_length must leave room for the start token and two separators"
            )

    def for_vocabulary(self, token_ids: Mapping[str, int]) -> "Encoding":
        """Return this encoding with the vocabulary's special token ids, unless any default id was overridden."""
        if any(
            getattr(self, name) != getattr(Encoding, name) for name in _SPECIAL_TOKENS
        ):
            return self
        special_ids = {
            name: token_ids[token]
            for name, token in _SPECIAL_TOKENS.items()
            if token in token_ids
        }
        return replace(self, **special_ids)

    def join(
        self, df: DataFrame, first_col: str, second_col: str | None = None
    ) -> DataFrame:
        """Replace one or two token id columns with unpadded ``input_ids``.

        Also adds ``first_segment_length`` and ``n_dropped``, the number of truncated tokens. Pairs are truncated from
        the end of the longer sequence, or of the second on a tie.
        """
        token_cols = [first_col] if second_col is None else [first_col, second_col]
        truncated_lengths = self._kept_lengths(*map(F.size, token_cols))
        parts = [F.array(F.lit(self.start_id))]
        for token_col, length in zip(token_cols, truncated_lengths):
            parts += [F.slice(token_col, 1, length), F.array(F.lit(self.separator_id))]
        n_dropped = sum(map(F.size, token_cols)) - sum(truncated_lengths)
        cols = {
            "input_ids": F.concat(*parts),
            "first_segment_length": truncated_lengths[0] + 2,
            "n_dropped": n_dropped,
        }
        return df.withColumns(cols).drop(*token_cols)

    def pad(self, joined_df: DataFrame) -> DataFrame:
        """Pad the output of ``join`` into the ``INPUT_VECTOR_COLUMNS``, failing if any length is not ``max_length``."""
        length = F.size("input_ids")
        first_length = F.col("first_segment_length")

        def pad_array(values: Column, pad_value: int) -> Column:
            padding = F.array_repeat(F.lit(pad_value), self.max_length - length)
            return (
                F.concat(padding, values)
                if self.pad_left
                else F.concat(values, padding)
            )

        def validate_length(col_name: str) -> Column:
            error = F.raise_error(
                f"{col_name} does not have {self.max_length} elements"
            )
            return (
                F.when(F.size(col_name) == self.max_length, F.col(col_name))
                .otherwise(error)
                .alias(col_name)
            )

        segments = F.concat(
            F.array_repeat(F.lit(0), first_length),
            F.array_repeat(F.lit(1), length - first_length),
        )
        vectors = {
            "input_ids": pad_array(F.col("input_ids"), self.padding_id),
            "segment_ids": pad_array(
                segments, _LEFT_PADDING_SEGMENT if self.pad_left else 0
            ),
            "padding_mask": pad_array(F.array_repeat(F.lit(1), length), 0),
        }
        passthrough_cols = [
            name
            for name in joined_df.columns
            if name not in ("input_ids", "first_segment_length")
        ]
        return joined_df.withColumns(vectors).select(
            *passthrough_cols, *map(validate_length, INPUT_VECTOR_COLUMNS)
        )

    def unpadded_length(self, *token_counts: Column) -> Column:
        """Return the sequence length that ``join`` produces for texts with the given token counts."""
        return F.least(
            sum(token_counts) + len(token_counts) + 1, F.lit(self.max_length)
        )

    def length_statistics(self, df: DataFrame, group_cols: list[str]) -> DataFrame:
        """Compute each group's row count, maximum and mean ``length``, and fraction of rows at the length limit."""
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("n_examples"),
            F.max("length").alias("max_length"),
            F.avg("length").alias("mean_length"),
            F.avg((F.col("length") == self.max_length).cast("double")).alias(
                "clipped_share"
            ),
        )

    def _kept_lengths(
        self, first_length: Column, second_length: Column | None = None
    ) -> list[Column]:
        if second_length is None:
            return [F.least(first_length, F.lit(self.max_length - 2))]
        max_tokens = self.max_length - 3
        truncated_first = F.least(
            first_length,
            F.greatest(F.lit((max_tokens + 1) // 2), max_tokens - second_length),
        )
        return [truncated_first, F.least(second_length, max_tokens - truncated_first)]
