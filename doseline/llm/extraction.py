"""Main text extraction for web pages: a decision tree classifies each text block as content or boilerplate."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doseline.llm.decision_tree import Tree, predict, fit_tree
from doseline.llm.frames import map_texts
from doseline.llm.html_blocks import FEATURES, Page
from doseline.llm.html_examples import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"

# Force separate branches for blocks inside a marked-up article, outside one, and on pages without one. Otherwise the
# weaker heuristics needed for the last group would reduce accuracy on the unambiguous cases.
_IN_ARTICLE_SPLITS = [
    (FEATURES.index("in_article"), threshold) for threshold in (0.5, -0.5)
]


def train_block_classifier(
    labelled_pages: Iterable[tuple[str, str]] | None = None,
    max_depth: int = 12,
    split_cost: float = 3,
) -> Tree:
    """Train the classifier on a small dataset of (HTML, main text) pairs, by default the built-in synthetic pages.

    A block is labelled positive if it equals one of the main text's blocks, which are separated by blank lines.
    """
    features = [np.empty((0, len(FEATURES)))]
    labels = []
    for source, main_text in (
        generate_labelled_pages() if labelled_pages is None else labelled_pages
    ):
        page, main_blocks = Page(source or ""), set(
            (main_text or "").split(BLOCK_SEPARATOR)
        )
        features.append(page.features())
        labels += [block.text in main_blocks for block in page.blocks]
    return fit_tree(
        np.concatenate(features),
        np.array(labels, bool),
        max_depth,
        split_cost,
        _IN_ARTICLE_SPLITS,
    )


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, in order and separated by blank lines.

    Character references are decoded. Within a block, each whitespace run or single ``br`` becomes one space; two
    consecutive ``br`` tags end the block. A null, empty or all-boilerplate page yields an empty string. An existing
    ``text`` column is replaced, other columns and duplicate rows are preserved, and no shuffle is needed.
    """

    def extract_batch(sources: list[bytes]) -> pa.Array:
        parsed_pages = [
            Page(source.decode("utf-8-sig", errors="replace")) for source in sources
        ]
        keep_flags = iter(
            predict(
                classifier, np.concatenate([page.features() for page in parsed_pages])
            ).tolist()
        )
        texts = [
            BLOCK_SEPARATOR.join(
                [block.text for block in page.blocks if next(keep_flags)]
            )
            for page in parsed_pages
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))
