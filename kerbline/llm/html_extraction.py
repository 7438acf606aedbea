"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Each block has structural features (ancestor tags and page zone) and text features (length, link
density, final punctuation and its container's share of the text). The CRF combines these with the
labels of neighbouring blocks, and each page is Viterbi-decoded as a single sequence.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.crf import Chain, Crf
from kerbline.llm.frames import (
    alias_columns,
    as_valid_utf8,
    uniform,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HINTED,
    Block,
    extract_leaf_blocks,
)

MAX_TRAINING_CHAINS = 2000
# Training splits long pages into chains of this many blocks. Decoding always uses the whole page.
TRAINING_CHAIN_BLOCKS = 64

# The prior model, whose weights also apply to features absent from the training data.
# Adjacent blocks tend to share a label, especially within the same container (second matrix).
DEFAULT_MODEL = Crf(
    {
        "zone=article": 14.0,
        "zone=hinted": 8.0,
        "zone=outside": -12.0,
        "zone=furniture": -16.0,
        "links=2": -2.0,
        "links=3": -6.0,
        "words=1": -1.0,
        "words=2": -1.0,
        "words=5": 1.0,
        "words=6": 2.0,
        "container=0": -2.0,
        "container=2": 1.0,
        "container=3": 2.0,
        "notice": -6.0,
        "side_section": -30.0,
    },
    np.array([np.eye(2) * 0.25, np.eye(2) * 1.5]),
)

# Common phrases in legal and consent notices, matched only in blocks up to `_MAX_NOTICE_CHARS`.
_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|our newsletter"
)
_MAX_NOTICE_CHARS = 300
_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main", "section"}
_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "edges": pa.list_(pa.int8()),
        "labels": pa.list_(pa.bool_()),
    }
)


def extract_main_text(
    pages: DataFrame, model: Crf, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks that `model` keeps, one per line in document order.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to
    one space. Pages are parsed in full, however long or malformed. A null page, or one without main
    text, yields an empty string. Rows are neither shuffled nor merged, and any existing `text`
    column is replaced.
    """

    def extract_text(html: str | None) -> str:
        blocks = extract_leaf_blocks(html)
        return "\n".join(
            block.text for block in compress(blocks, model.decode(_build_chain(blocks)))
        )

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(html.as_py()) for html in html_batch], pa.string()
        )

    return unnest_columns(
        nest_columns(pages, text=extract_text_udf(as_valid_utf8(html_column))), "text"
    )


def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    main_text_column: str | None = None,
    max_chains: int = MAX_TRAINING_CHAINS,
) -> Crf:
    """Train the CRF on at most `max_chains` block sequences from a hash-based sample of pages.

    With `main_text_column`, a block is labelled as main text if it matches a line of that column.
    Otherwise labels are inferred from `<article>` and `<main>` elements. Each page is also added
    with its semantic markup masked, so that the model generalizes to pages without it.
    Unlabelled pages are ignored; if no page has labels, `DEFAULT_MODEL` is returned.
    """
    ground_truth = as_valid_utf8(main_text_column) if main_text_column else F.lit(None)
    pages = pages.select(
        *alias_columns(
            html=as_valid_utf8(html_column), known=ground_truth.cast("string")
        )
    )
    pages = pages.dropna(subset=["known"]) if main_text_column else pages

    def label_pages(batches):
        for batch in batches:
            for html, main_text in zip(batch["html"], batch["known"]):
                if page_chains := list(
                    _generate_training_chains(
                        extract_leaf_blocks(html.as_py()), main_text.as_py()
                    )
                ):
                    yield pa.record_batch(list(zip(*page_chains)), _CHAIN_SCHEMA)

    training_rows = (
        pages.where(uniform("html") * pages.count() < max_chains)
        .distinct()
        .mapInArrow(label_pages, from_arrow_schema(_CHAIN_SCHEMA))
        .distinct()
        .orderBy(F.xxhash64("features", "edges", "labels"))
        .take(max_chains)
    )
    chains = [
        Chain([item.split() for item in features], *rest)
        for features, *rest in training_rows
    ]
    return DEFAULT_MODEL.trained_on(chains)


def _generate_training_chains(
    blocks: Sequence[Block], main_text: str | None
) -> Iterator[tuple]:
    if main_text is None:
        labels = [zone == "article" for zone in _classify_zones(blocks)]
        if not any(labels):
            return
    else:
        lines = {" ".join(line.split()) for line in main_text.split("\n")}
        labels = [block.text in lines for block in blocks]
    for chain in (_build_chain(blocks), _build_chain(blocks, hide_markup=True)):
        columns = list(map(" ".join, chain.features)), chain.edges, labels
        for start in range(0, len(blocks), TRAINING_CHAIN_BLOCKS):
            yield tuple(
                column[start : start + TRAINING_CHAIN_BLOCKS] for column in columns
            )


def _build_chain(blocks: Sequence[Block], hide_markup: bool = False) -> Chain:
    containers = [block.element.container for block in blocks]
    prose_chars = Counter()
    for block, container in zip(blocks, containers):
        prose_chars[container] += block.prose
    max_prose_chars = max([1, *prose_chars.values()])
    masked_tags = dict.fromkeys(_SEMANTIC_TAGS, "div") if hide_markup else {}
    features = []
    for (text, element, link_density), zone in zip(blocks, _classify_zones(blocks)):
        features.append(
            [
                f"zone={'unmarked' if hide_markup else zone}",
                f"tag={masked_tags.get(element.block, element.block)}",
                *sorted(
                    {f"in={masked_tags.get(tag, tag)}" for tag in element.ancestors}
                ),
                f"words={min((text.count(' ') + 1).bit_length(), 6)}",
                f"links={round(3 * link_density)}",
                f"container={round(3 * prose_chars[element.container] / max_prose_chars)}",
                "sentence" if text[-1] in ".!?…。" else "fragment",
                *["notice"]
                * bool(len(text) <= _MAX_NOTICE_CHARS and _NOTICE.search(text.lower())),
                *["side_section"] * element.is_side_section,
            ]
        )
    return Chain(
        features, [int(prev == curr) for prev, curr in pairwise([None, *containers])]
    )


def _classify_zones(blocks: Sequence[Block]) -> Iterator[str]:
    """Yield each block's zone relative to the page's strongest content landmark.

    If any article has a headline, articles without one are treated as teasers or replies.
    """
    elements = [block.element for block in blocks]
    content_elements = [element for element in elements if not element.furniture]
    max_landmark = max((element.landmark for element in content_elements), default=0)
    articles_with_h1 = {
        element.article
        for element in content_elements
        if element.article and element.block == "h1"
    }
    content_zone = {0: "unmarked", HINTED: "hinted"}.get(max_landmark, "article")
    for element in elements:
        in_content = (
            element.article in articles_with_h1
            if articles_with_h1
            else element.landmark == max_landmark
        )
        zone = content_zone if in_content else "outside"
        yield "furniture" if element.furniture else zone
