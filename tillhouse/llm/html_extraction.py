"""Main text extraction from web pages, using a linear-chain conditional random field (CRF) over leaf blocks.

Block features come from the ancestors' tags and names, the block's text, and its position relative to the
page's content container (``trunk``): the element that directly holds the most body text. Viterbi decoding labels
all blocks of a page jointly, so a short paragraph inside an article is kept and a long one in boilerplate is dropped.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.html_blocks import ELEMENT_FLAGS, Element, Page
from tillhouse.llm.tasks import map_text_batches, ship_library, sanitise_text
from tillhouse.llm.text_shape import piecewise_linear_basis
from tillhouse.llm.training import uniform_sample

# An ancestor with any of these flags marks a block as likely boilerplate.
BOILERPLATE_MASK = sum(
    ELEMENT_FLAGS[name]
    for name in (
        "navigation",
        "footer",
        "aside",
        "form",
        "notice",
        "advert",
        "comments",
    )
)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TAG_GROUPS = (
    ("p",),
    ("h1",),
    _HEADINGS[1:],
    ("li", "dt", "dd"),
    ("td", "th"),
    ("pre", "blockquote", "figcaption"),
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS, 1) for tag in tags
}
# Weights for text in boilerplate, next to the headline, or in an article, used to choose the content container.
_CHROME_WEIGHT = 0.0001
_HEADLINE_WEIGHT = 6
_ARTICLE_WEIGHT = 4
# Number of statistics that ``_iter_block_stats`` yields per block.
_NUM_BLOCK_STATS = 18
# Labels come in long runs, which transition weights alone could fit. Regularising the transitions gives the
# features enough weight to keep an isolated paragraph.
_TRANSITION_PENALTY = 300.0


def train_extractor(
    labelled_df: DataFrame, *, max_pages: int = 2000, max_blocks: int = 80
) -> LinearChainCRF:
    """Train the CRF on up to ``max_pages`` labelled pages, using up to ``max_blocks`` blocks per page.

    ``labelled_df`` needs the columns ``html`` and ``content``, a boolean array marking which leaf blocks are main
    text (see ``page_labels``). Pages whose labels are null or do not match the block count are skipped. Long pages
    contribute only their first and last blocks. With no training pages, the model labels every block as main text.
    """
    ship_library(labelled_df.sparkSession)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page, labels = Page(row["html"]), row["content"]
            if labels and len(labels) == len(page.blocks) and None not in labels:
                positions = np.arange(len(labels))
                sample_mask = np.minimum(positions, positions[::-1]) < max_blocks // 2
                features = extract_block_features([page])[sample_mask].ravel()
                yield pa.record_batch(
                    {"features": [features], "content": [np.array(labels)[sample_mask]]}
                )

    sample_df = uniform_sample(
        labelled_df.select(sanitise_text("html").alias("html"), "content"), max_pages
    )
    examples = sample_df.mapInArrow(
        build_examples, "features array<float>, content array<boolean>"
    ).toArrow()
    features = examples["features"].combine_chunks()
    labels = examples["content"].combine_chunks()
    return fit_crf(
        features.flatten().to_numpy().reshape(-1, extract_block_features([]).shape[1]),
        labels.value_lengths().to_numpy(),
        labels.flatten().to_numpy(zero_copy_only=False),
        step_penalty=_TRANSITION_PENALTY,
    )


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, *, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add an ``output`` column with each page's main text blocks, space-separated and in document order.

    The result is an empty string for pages that are null, empty or have no main text. Pages are parsed in full and
    in linear time, even if malformed, deeply nested or very long. No shuffle is needed. Duplicate rows get identical
    results, and empty input produces empty output.
    """
    return pages.withColumn(
        output,
        map_text_batches(
            pages.sparkSession, partial(main_texts, model=model), "string", html
        ),
    )


def main_texts(htmls: pa.Array, model: LinearChainCRF) -> pa.Array:
    pages = [Page(html) for html in htmls.to_pylist()]
    block_counts = np.array([len(page.blocks) for page in pages])
    labels = np.split(
        model.decode(extract_block_features(pages), block_counts),
        lengths_to_offsets(block_counts)[1:-1],
    )
    content_blocks = (
        compress(page.blocks, is_content.tolist())
        for page, is_content in zip(pages, labels, strict=True)
    )
    return pa.array(
        [" ".join(block.text for block in blocks) for blocks in content_blocks],
        pa.string(),
    )


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row per block and values in [0, 1]."""
    block_stats = np.array(
        [stats for page in pages for stats in _iter_block_stats(page)], np.int64
    ).reshape(-1, _NUM_BLOCK_STATS)
    (
        chars,
        link_chars,
        tag_group,
        shared_flags,
        own_flags,
        steps_up,
        steps_down,
        *indicators,
    ) = block_stats.T
    flag_masks = np.array(list(ELEMENT_FLAGS.values()))
    return np.column_stack(
        [
            piecewise_linear_basis(chars, (0, 15, 40, 100, 300)),
            piecewise_linear_basis(link_chars / chars, (0, 0.2, 0.5, 0.8, 1)),
            tag_group[:, None] == np.arange(len(_TAG_GROUPS) + 1),
            (shared_flags[:, None] & flag_masks) > 0,
            (own_flags[:, None] & flag_masks) > 0,
            (shared_flags & BOILERPLATE_MASK) > 0,
            (own_flags & BOILERPLATE_MASK) > 0,
            piecewise_linear_basis(steps_up, (0, 1, 2, 3)),
            piecewise_linear_basis(steps_down, (0, 1, 2, 3, 4)),
            *(indicator > 0 for indicator in indicators),
        ]
    )


def _iter_block_stats(page: Page) -> Iterator[tuple[int, ...]]:
    """Yield the raw statistics used to build each block's features.

    Flags are split at the lowest common ancestor of the block and the content container. Flags at or above that
    ancestor are shared with the container, and those below it are the block's own.
    """
    if not page.blocks:
        return
    outline = _PageOutline(page)
    container = outline.trunk
    headline_index = outline.headline()
    path_stats = {
        element: (outline.traits[element], 0, distance, 0)
        for distance, element in enumerate(_iter_self_and_ancestors(container))
    }
    for element in page.elements:
        if element not in path_stats:
            shared_flags, own_flags, steps_up, steps_down = path_stats[element.parent]
            path_stats[element] = (
                shared_flags,
                own_flags | element.traits,
                steps_up,
                steps_down + 1,
            )

    page_has_article = any(
        element.traits & ELEMENT_FLAGS["article"] for element in page.elements
    )
    container_blocks = [
        block
        for block in page.blocks
        if container in (block.element, block.element.parent)
    ]
    longest_block = max(
        container_blocks,
        key=lambda block: (
            not outline.traits[block.element] & BOILERPLATE_MASK,
            len(block.text),
        ),
    )
    for index, block in enumerate(page.blocks):
        text, (shared_flags, own_flags, steps_up, steps_down) = (
            block.text,
            path_stats[block.element],
        )
        is_body_text = (
            not steps_up
            and not (shared_flags | own_flags) & BOILERPLATE_MASK
            and block.link_chars < len(text)
        )
        yield (
            len(text),
            block.link_chars,
            _GROUP_BY_TAG.get(block.element.tag, 0),
            shared_flags,
            own_flags,
            steps_up,
            steps_down,
            text[-1] in '.!?"”。…',
            "©" in text,
            is_body_text,
            is_body_text and steps_down <= 1,
            is_body_text
            and steps_down <= 1
            and block.element.tag == longest_block.element.tag,
            is_body_text and block is longest_block,
            is_body_text and steps_down <= 1 and block.element.tag == "p",
            index == headline_index,
            index < headline_index,
            index >= container.end,
            page_has_article
            and not (shared_flags | own_flags) & ELEMENT_FLAGS["article"],
        )


class _PageOutline:
    """A page's title heading, each element's own and inherited flags (``traits``), and the content container (``trunk``)."""

    def __init__(self, page: Page):
        self._page = page
        self._title = self._find_title()
        # Elements enclosing the title or <main> content are layout wrappers, so ignore their boilerplate flags.
        main_element = next(
            (element for element in page.elements if element.tag == "main"), None
        )
        self._frames = {
            *_iter_self_and_ancestors(self._title),
            *_iter_self_and_ancestors(main_element),
        } - {self._title}
        self.traits: dict[Element | None, int] = {None: 0}
        for element in page.elements:
            own_flags = (
                element.traits & ~BOILERPLATE_MASK
                if element in self._frames
                else element.traits
            )
            self.traits[element] = self.traits[element.parent] | own_flags
        self.trunk = self._find_trunk()

    def headline(self) -> int:
        """Return the block index of the heading at or shortly before the start of the content container, or -1."""
        heading_tags = _HEADINGS[: 1 if self._title else 2]
        search_root = list(islice(_iter_self_and_ancestors(self.trunk), 3))[-1]
        for index in reversed(
            range(search_root.first, min(self.trunk.first + 2, self.trunk.end))
        ):
            element = self._page.blocks[index].element
            if (
                element.tag in heading_tags
                and not self.traits[element] & BOILERPLATE_MASK
            ):
                return index
        return -1

    def _find_title(self) -> Element | None:
        """Return the link-free ``h1`` with the fewest boilerplate or header ancestors, taking the last on a tie."""
        boilerplate_depth: dict[Element | None, int] = {None: 0}
        for element in self._page.elements:
            boilerplate_depth[element] = boilerplate_depth[element.parent] + bool(
                element.traits & (BOILERPLATE_MASK | ELEMENT_FLAGS["header"])
            )
        candidates = [
            block.element
            for block in self._page.blocks
            if block.element.tag == "h1" and not block.link_chars
        ]
        return min(reversed(candidates), key=boilerplate_depth.get, default=None)

    def _find_trunk(self) -> Element:
        title = self._title
        title_container = next(
            (
                element
                for element in _iter_self_and_ancestors(title)
                if element.end - element.first > 1
            ),
            None,
        )
        scores: dict[Element, float] = defaultdict(float)
        for block in self._page.blocks:
            element, flags = block.element, self.traits[block.element]
            is_paragraph = (
                element.end - element.first <= 1
                and element.parent
                and element not in self._frames
            )
            container = element.parent if is_paragraph else element
            follows_title = (
                title
                and container.parent is title_container
                and container.first == title.end
            )
            weight = (
                _HEADLINE_WEIGHT if container is title_container or follows_title else 1
            )
            weight *= (
                _CHROME_WEIGHT
                if flags & BOILERPLATE_MASK
                else _ARTICLE_WEIGHT if flags & ELEMENT_FLAGS["article"] else 1
            )
            scores[container] += weight * (len(block.text) - block.link_chars)
        return max(scores, key=scores.get)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
