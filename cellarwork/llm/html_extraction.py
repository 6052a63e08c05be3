"""Extract the main text of web pages by classifying each block with a recurrent model.

The labeller is trained once on a bounded sample of pages, and its weights have a fixed size of
under a megabyte. Extraction processes each page independently, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.llm.batches import map_texts
from cellarwork.llm.block_features import (
    BlockFeatures,
    join_features,
    extract_page_features,
)
from cellarwork.llm.block_labeller import BlockLabeller
from cellarwork.llm.expressions import text_or_empty
from cellarwork.llm.html_blocks import TextBlock, parse_blocks
from cellarwork.llm.html_layouts import (
    MAIN_CONTENT_MARKER,
    REGIONS,
    generate_random_page,
)
from cellarwork.llm.saved_models import save_model
from cellarwork.sources.state import State, load_state

STATE_KIND = "block labeller"
SLICE_BYTES = 1 << 20
MIN_LAYOUT_WORDS = 2000
BOILERPLATE_PATHS = frozenset(("nav", "aside", "footer", "form", "dialog")) | {
    f".{name}"
    for region, (_, names) in REGIONS.items()
    if region not in ("article", "header")
    for name in names.split()
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training the block labeller.

    Training collects at most ``sample_pages`` pages of up to ``max_page_chars`` characters, and
    generates ``layouts`` synthetic pages from their words. These limits do not apply to extraction.
    """

    sample_pages: int = 200
    max_page_chars: int = 200_000
    layouts: int = 1600
    epochs: int = 8
    seed: int = 0


def fit_labeller(
    pages: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    html_column: str = "html",
    main_text_column: str | None = None,
) -> BlockLabeller:
    """Train on pages sampled by content hash, so the result is independent of partitioning.

    Labels come from the lines of ``main_text_column`` when it is given and not null, and otherwise
    from the page's ``article`` element, if any. If the input is empty, only synthetic pages are
    used.
    """
    main_text = (
        F.col(main_text_column) if main_text_column else F.lit(None).cast("string")
    )
    input_df = pages.select(
        text_or_empty(html_column).alias("html"), main_text.alias("main_text")
    )
    # Downsample first to keep the number of pages in the final sort close to the sample size.
    page_hash = F.xxhash64("html")
    downsampled_df = input_df.filter(
        page_hash % max(pages.count() // (2 * settings.sample_pages + 1), 1) == 0
    )
    eligible_df = downsampled_df.filter(
        F.length("html").between(1, settings.max_page_chars)
    ).distinct()
    sample = (
        eligible_df.orderBy(page_hash, "main_text")
        .limit(settings.sample_pages)
        .collect()
    )
    return train_labeller(sample, settings)


def train_labeller(
    sample: Sequence[tuple[str, str | None]],
    settings: TrainingSettings = TrainingSettings(),
) -> BlockLabeller:
    """Train on ``(html, main_text or None)`` pairs and synthetic pages built from their words."""
    examples, words = [], []
    for html, main_text in sample:
        blocks = parse_blocks(html.replace(MAIN_CONTENT_MARKER, ""))
        labels = _derive_labels(blocks, main_text)
        if labels.any() or blocks and main_text is not None:
            examples.append((extract_page_features(blocks), labels))
        words += " ".join(block.text for block in blocks).split()
    words += [f"w{i}" for i in range(len(words), MIN_LAYOUT_WORDS)]
    rng = Random(settings.seed)
    synthetic_pages = (
        parse_blocks(generate_random_page(words, rng)) for _ in range(settings.layouts)
    )
    examples += map(_build_synthetic_example, filter(None, synthetic_pages))
    return BlockLabeller.train(examples, settings.epochs, settings.seed)


def save_labeller(spark: SparkSession, labeller: BlockLabeller, path: str) -> None:
    """Save the weights to a new directory so the same model can be reused across crawls."""
    weights = {name: values.tolist() for name, values in labeller.weights.items()}
    save_model(spark, path, STATE_KIND, State(weights))


def load_labeller(spark: SparkSession, path: str) -> BlockLabeller:
    """Load a model saved by ``save_labeller``."""
    weights = load_state(spark, path, STATE_KIND).parameters
    return BlockLabeller(
        {name: np.array(values, np.float32) for name, values in weights.items()}
    )


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    keep_columns: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return ``keep_columns`` and a ``text`` column of main blocks, one per line in page order.

    Every block is labelled, even on very long or malformed pages. Pages that are null, empty or
    have no main text produce an empty string. Duplicate rows are preserved.
    """

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [extract_main_text_batch(htmls.to_pylist(), labeller)]

    keyed_df = pages.select(
        F.struct(*keep_columns).alias("kept"), F.col(html_column).alias("html")
    )
    extracted_df = map_texts(
        keyed_df, "kept", "html", extract_batch, "text string", SLICE_BYTES
    )
    return extracted_df.select("kept.*", "text")


def extract_main_text_batch(htmls: Sequence[str], labeller: BlockLabeller) -> list[str]:
    """Extract the main text of each page in a batch."""
    pages = [parse_blocks(html) for html in htmls]
    features = join_features([extract_page_features(blocks) for blocks in pages])
    predictions = np.split(
        labeller.logits(features) > 0, np.cumsum(features.page_sizes)
    )
    return [
        "\n".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(pages, predictions)
    ]


def _derive_labels(blocks: list[TextBlock], main_text: str | None) -> np.ndarray:
    if main_text is not None:
        lines = {" ".join(line.split()) for line in main_text.split("\n")}
        return np.array([block.text in lines for block in blocks], bool)
    paths = (block.owner.path for block in blocks)
    return np.array(
        ["article" in path and not path & BOILERPLATE_PATHS for path in paths], bool
    )


def _build_synthetic_example(
    blocks: list[TextBlock],
) -> tuple[BlockFeatures, np.ndarray]:
    labels = np.array([MAIN_CONTENT_MARKER in block.text for block in blocks])
    for block in blocks:
        block.text = block.text.replace(MAIN_CONTENT_MARKER, "")
    return extract_page_features(blocks), labels
