"""Main text extraction from web pages using two-pass, rule-based block classification.

See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass
classifies each block independently by link density, length and stop-word density. The second pass
reclassifies ambiguous blocks using the nearest good or bad block on each side.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from callhouse.llm.texts import map_texts

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i if in is it its not of
    on or she so that the their there they this to was we were which who will with would you

    als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat
    ich im ist mit nach nicht noch oder sich sie sind über um und von vor war wie wir wird zu zum

    à au aux avec ce ces dans de du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui sa se ses son sont sur un une vous

    al como con del el las lo los más no o para pero por su sus una y ya""".split()
)
PROSE_TAGS = HEADINGS | {"blockquote", "dd", "dt", "li", "p", "pre", "td", "th"}
# Boilerplate markers that some sites also put on an element wrapping the whole page.
LAYOUT_MARKERS = {"form", "sidebar"}

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
UNCLEAR = "unclear"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add `text`, extracted from `html`, and `n_chars`, its length in code points. No shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined with
    a space. The text is empty if `html` is null or has no good block. Each row is parsed in full
    and independently, so duplicate rows produce identical output.
    """

    def process_chunk(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, thresholds) for html in htmls.to_pylist()],
            pa.string(),
        )

    extracted_df = pages_df.withColumn(
        "text", map_texts("html", process_chunk, "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the joined text of a page's blocks that are classified as good."""
    blocks = parse_blocks(html)
    if wrappers := _wrappers(blocks, thresholds):
        blocks = parse_blocks(html, wrappers)
    article_blocks = _find_article_blocks(blocks)
    in_article, blocks = bool(article_blocks), article_blocks or blocks
    labels = _reclassify_by_context(
        blocks,
        [_classify_block(block, thresholds, in_article) for block in blocks],
        in_article,
    )
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def _wrappers(blocks: list[Block], thresholds: BlockThresholds) -> list[Element]:
    """Return the headline and its ancestors if their `LAYOUT_MARKERS` would exclude all content."""

    def is_content(block: Block) -> bool:
        element = block.element
        is_prose = (
            element.tag in PROSE_TAGS or len(block.text) >= thresholds.short_length
        )
        is_candidate = (
            not element.furniture and block.link_density <= thresholds.max_link_density
        )
        return is_candidate and (is_prose or bool(element.regions))

    if any(map(is_content, blocks)):
        return []
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    wrappers = [
        headline for headline in headlines if headline.furniture <= LAYOUT_MARKERS
    ][-1:]
    while wrappers and wrappers[-1].container:
        wrappers.append(wrappers[-1].container)
    return wrappers


def _find_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks in the page's article container, or an empty list if there is none.

    The container is `article` or `main` if it contains the headline or over a third of the prose.
    The fallback is the headline's parent, if it contains over a third of the prose but not all.
    """

    def prose_length(subset: list[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in subset)

    candidates = [block for block in blocks if not block.element.furniture]
    headlines = [block.element for block in candidates if block.element.tag == "h1"]
    for region in ("article", "main"):
        contained = [block for block in candidates if region in block.element.regions]
        if any(region in h.regions for h in headlines) or 3 * prose_length(
            contained
        ) > prose_length(candidates):
            return contained
    for parent in (headline.container for headline in headlines[-1:]):
        contained = [
            b
            for i, b in enumerate(blocks)
            if parent.holds(i) and not b.element.furniture
        ]
        if 3 * prose_length(contained) > prose_length(candidates) and 1 < len(
            contained
        ) < len(candidates):
            return contained
    return []


def _classify_block(block: Block, thresholds: BlockThresholds, in_article: bool) -> str:
    """The first pass. In a marked article, a block needs less to count as good."""
    max_link_density = (
        thresholds.max_article_link_density
        if in_article
        else thresholds.max_link_density
    )
    if block.element.furniture or block.link_density > max_link_density:
        return BAD
    if len(block.text) < thresholds.short_length:
        return UNCLEAR
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_density < thresholds.low_stop_density:
        return UNCLEAR if in_article or block.element.tag in PROSE_TAGS else BAD
    is_prose = (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    )
    return GOOD if is_prose or in_article else LIKELY


def _reclassify_by_context(
    blocks: list[Block], labels: list[str], in_article: bool
) -> list[str]:
    """The second pass. The edges of a marked article count as good, those of a page as bad."""
    undecided = [i for i, label in enumerate(labels) if label in (LIKELY, UNCLEAR)]
    if undecided and not in_article and GOOD not in labels:
        labels[max(undecided, key=lambda i: len(blocks[i].text))] = GOOD
    labels, sentinel_idx = [*labels, GOOD if in_article else BAD], len(blocks)

    def find_nearest_decided(indices: range) -> list[int]:
        def step(last_decided: int, i: int) -> int:
            return i if labels[i] in (GOOD, BAD) else last_decided

        return list(accumulate(indices, step, initial=sentinel_idx))[1:]

    prev_decided = find_nearest_decided(range(sentinel_idx))
    next_decided = find_nearest_decided(range(sentinel_idx)[::-1])[::-1]
    for i in undecided:
        good_neighbours = [
            j for j in (prev_decided[i], next_decided[i]) if labels[j] == GOOD
        ]
        if len(good_neighbours) == 1 and not in_article:
            labels[i] = (
                GOOD
                if _belongs_with_neighbour(
                    blocks, i, good_neighbours[0], labels[i] == LIKELY
                )
                else BAD
            )
        else:
            labels[i] = GOOD if good_neighbours else BAD
    return labels[:sentinel_idx]


def _belongs_with_neighbour(
    blocks: list[Block], block_idx: int, good_idx: int, is_likely: bool
) -> bool:
    """Check if a block is a heading for its only good neighbour or similar text in its parent."""
    element = blocks[block_idx].element
    neighbour = blocks[good_idx].element
    if element.tag in HEADINGS:
        return block_idx < good_idx
    is_similar = is_likely or element.tag in PROSE_TAGS or element.tag == neighbour.tag
    return is_similar and (neighbour.container or neighbour).holds(block_idx)
