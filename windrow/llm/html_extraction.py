"""Extract a page's main text by classifying its flat text blocks with a decision tree.

See Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010). Python only
splits the page into blocks. Feature extraction, prediction and concatenation are row-level Spark
expressions, so no shuffle is needed. Training and inference share the same feature definitions.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from windrow.llm.decision_tree import Tree, predict_with_tree, fit_tree
from windrow.llm.html_blocks import UNMARKED, split_blocks
from windrow.llm.tables import sanitize_text

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "heading": pa.int32(),
        "furniture": pa.bool_(),
        "region": pa.int32(),
    }
)
_PAGE_TYPE = pa.struct({"blocks": pa.list_(_BLOCK_TYPE), "best_region": pa.int32()})


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace ``text`` with the ``html`` blocks that ``tree`` classifies as main text.

    Blocks are joined with newlines. The text is empty if no block qualifies or the page is null.
    Malformed or truncated markup is parsed on a best-effort basis. Rows are processed
    independently, including duplicates.
    """
    # Store the parsed page in ``text`` so that no temporary column can collide with the input.
    page = F.col("text")
    main_blocks = F.filter(
        page["blocks"],
        lambda block, index: predict_with_tree(
            tree, _block_features(page, block, index)
        ),
    )
    parsed_df = pages_df.withColumn("text", _parse_html(sanitize_text("html")))
    return parsed_df.withColumn("text", F.array_join(main_blocks["text"], "\n"))


def fit_block_tree(
    examples_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_leaf: int = 3,
) -> Tree:
    """Train the block classifier on pages with ``html`` and their expected ``main_text``.

    A block is labelled as main text if it equals a line of ``main_text``. Training uses at most
    ``max_blocks`` blocks, sampled by hash. With no training data, the tree accepts every block.
    """
    page = F.col("page")

    def build_training_row(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _block_features(page, block, index).items()
        )
        label = F.array_contains("lines", block["text"]).alias("label")
        return F.struct(*features, label, F.xxhash64("page_hash", index).alias("draw"))

    parsed_df = examples_df.select(
        _parse_html(sanitize_text("html")).alias("page"),
        F.xxhash64("html").alias("page_hash"),
        F.split(sanitize_text("main_text"), "\n").alias("lines"),
    )
    blocks_df = parsed_df.select(
        F.inline(F.transform(page["blocks"], build_training_row))
    )
    train_pdf = (
        blocks_df.orderBy("draw").limit(max_blocks).drop("draw").toArrow().to_pandas()
    )
    return fit_tree(
        train_pdf.drop(columns="label"),
        train_pdf["label"].to_numpy(),
        max_depth,
        min_leaf,
    )


def _parse_html(html: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_PAGE_TYPE))
    def page_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_blocks_and_best_region(page.as_py()) for page in pages), _PAGE_TYPE
        )

    return page_blocks(html)


def _blocks_and_best_region(page: str) -> tuple[list, int]:
    blocks = split_blocks(page)
    return blocks, max(
        (block.region for block in blocks if not block.furniture), default=UNMARKED
    )


def _block_features(page: Column, block: Column, index: Column) -> dict[str, Column]:
    """Build a block's feature columns. Features of a missing neighbour default to zero."""
    best_region = page["best_region"]
    features = {
        "furniture": block["furniture"].cast("int"),
        # 1 inside the page's highest-ranked content region, -1 outside it, 0 if there is none.
        "placement": F.when(best_region == UNMARKED, 0)
        .when(block["region"] == best_region, 1)
        .otherwise(-1),
        "heading": block["heading"],
        "words": block["words"],
        "link_density": block["link_density"],
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        neighbour = F.get(page["blocks"], index + offset)
        for name in ("words", "link_density"):
            features[f"{prefix}_{name}"] = F.coalesce(neighbour[name], F.lit(0))
    return features
