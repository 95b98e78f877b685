"""Extract the main text of web pages using a decision tree over flattened text blocks.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010. A block is
classified by its own and its neighbours' word counts and link densities, plus a few features of the enclosing markup.
The tree is trained on a small labelled table and compiled to a Spark expression, so extraction needs no shuffle.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.frames import string_or_empty
from orderloom.llm.html_blocks import FEATURES, Block, text_blocks
from orderloom.llm.words import iter_text_slices
from orderloom.operators.frames import create_literal_df

# In a labelled page, each block of main text starts with this marker.
MAIN_TEXT_MARKER = "¶"
_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64()}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            (name, _ARROW_TYPES[python_type])
            for name, python_type in Block.__annotations__.items()
        ]
    )
)


def extract_blocks(html: Column) -> Column:
    """Parse non-null HTML into an array of structs, one per block, with the fields of ``html_blocks.Block``."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_ARROW_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        batches = (
            pages[batch_slice].to_pylist() for batch_slice in iter_text_slices(pages)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(text_blocks, batch)), _BLOCKS_ARROW_TYPE)
                for batch in batches
            ]
        )

    return parse_pages(F.make_valid_utf8(html))


def load_labelled_blocks(
    spark: SparkSession, folder: Path = Path(__file__).parent / "labelled_pages"
) -> DataFrame:
    """Load training blocks from hand-labelled pages. The pages bundled with the library are synthetic."""
    pages = [
        (path.read_text(encoding="utf-8"),) for path in sorted(folder.glob("*.html"))
    ]
    blocks = create_literal_df(spark, pages, "html string").select(
        extract_blocks(F.col("html")).alias("blocks")
    )
    return blocks.select(F.inline("blocks")).withColumn(
        "main", F.col("text").startswith(MAIN_TEXT_MARKER)
    )


def _weighted_entropy(main_counts: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return the entropy of the main-text label in bits, multiplied by the row count."""
    return -sum(
        count * np.log2(np.maximum(count, 1) / row_counts)
        for count in (main_counts, row_counts - main_counts)
    )


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: a leaf predicting whether blocks are ``main`` text, or a threshold split on one feature."""

    main: bool
    feature: str | None = None
    threshold: float = 0.0
    low: "BlockTree | None" = None
    high: "BlockTree | None" = None

    @classmethod
    def fit(
        cls, blocks: DataFrame, max_depth: int = 6, sample_rows: int = 100_000
    ) -> "BlockTree":
        """Fit a tree to the boolean ``main`` label by information gain, on at most ``sample_rows`` hash-sampled blocks.

        Rows with nulls are ignored. A tied leaf or an empty training set predicts main text.
        """
        columns = [*FEATURES, "main"]
        sample = (
            blocks.select(columns)
            .dropna()
            .orderBy(F.xxhash64(*columns))
            .limit(sample_rows)
            .toArrow()
        )
        *features, labels = (
            column.to_numpy().astype(float) for column in sample.columns
        )
        return cls._grow(np.array(features), labels, max_depth)

    @classmethod
    def _grow(
        cls, features: np.ndarray, labels: np.ndarray, remaining_depth: int
    ) -> "BlockTree":
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if not remaining_depth or labels.sum() in (0, len(labels)):
            return leaf
        order = np.argsort(features, axis=1, kind="stable")
        sorted_values = np.take_along_axis(features, order, axis=1)
        low_main_counts = np.cumsum(labels[order], axis=1)[:, :-1]
        low_counts = np.arange(1, len(labels))
        impurity = _weighted_entropy(low_main_counts, low_counts) + _weighted_entropy(
            labels.sum() - low_main_counts, len(labels) - low_counts
        )
        impurity[sorted_values[:, 1:] == sorted_values[:, :-1]] = np.inf
        feature_index, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
        if impurity[feature_index, split_index] == np.inf:
            return leaf
        threshold = float(
            sorted_values[feature_index, split_index : split_index + 2].mean()
        )
        is_low = features[feature_index] <= threshold
        low, high = (
            cls._grow(features[:, mask], labels[mask], remaining_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return cls(leaf.main, FEATURES[feature_index], threshold, low, high)

    def keeps(self, block: Column) -> Column:
        if self.feature is None:
            return F.lit(self.main)
        return F.when(
            block[self.feature] <= self.threshold, self.low.keeps(block)
        ).otherwise(self.high.keeps(block))


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the main text extracted from each row's full ``html``.

    Retained blocks are joined with newlines in page order. Null HTML or a page without main text produces an
    empty string. If no tree is given, one is trained on the pages bundled with the library.
    """
    tree = tree or BlockTree.fit(load_labelled_blocks(pages.sparkSession))
    main_blocks = F.filter(extract_blocks(string_or_empty("html")), tree.keeps)
    return pages.withColumn("text", F.array_join(main_blocks["text"], "\n"))
