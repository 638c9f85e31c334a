"""Main text extraction from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's score is discounted by its link density. The
top-scoring container is kept, along with any siblings that appear to continue the same article.
"""

from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from latebird.llm.batches import limit_arrow_batch_size
from latebird.llm.html_blocks import Block, Element, read_blocks
from latebird.llm.tables import deduplicate_by_id

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags within an article. They propagate their score upwards and are never chosen as its container.
_CONTENT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MARKUP_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply ``main_text`` to each page's full ``html``; return ``page_id``, ``url`` and ``text``.

    Null HTML and pages without an article produce an empty string. Malformed markup is parsed on a
    best-effort basis, and ties go to the first container. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result. Page
    content is never shuffled.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in html], pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    unique_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    return unique_pages.select(
        "page_id", "url", extract(col("html").cast("string")).alias("text")
    )


def main_text(html: str) -> str:
    """Return the article's blocks in page order, one per line, with HTML entities decoded."""
    blocks, elements = read_blocks(html)
    # Exclude forms unless the whole page is wrapped in one, as it is on some sites.
    has_content_in_form = any(
        blocks[e.start].in_form for e in elements if e.is_promising and e.end > e.start
    )
    include_forms = has_content_in_form and all(block.in_form for block in blocks)
    include_mask = [include_forms or not block.in_form for block in blocks]
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]

    def link_density(element: Element) -> float:
        n_chars = cum_chars[element.end] - cum_chars[element.start]
        return (cum_link_chars[element.end] - cum_link_chars[element.start]) / max(
            n_chars, 1
        )

    scores = {
        element: (score + _MARKUP_BONUS * element.is_promising)
        * (1 - link_density(element))
        for element, score in _points(
            [b for b, included in zip(blocks, include_mask) if included]
        ).items()
    }
    best = max(scores, key=scores.get, default=None)
    if best is None or scores[best] <= 0:
        return ""

    def continues_article(sibling: Element) -> bool:
        if sibling.tag in _CONTENT_TAGS:
            is_text = sibling.tag == "h1" or not best.is_promising
            is_long = cum_chars[sibling.end] - cum_chars[sibling.start] >= 80
            return (is_text or is_long) and link_density(sibling) < _MAX_LINK_DENSITY
        return scores.get(sibling, 0) >= max(_SIBLING_SCORE_RATIO * scores[best], 3)

    if article := _enclosing_article(best):
        selected = [article]
    else:
        siblings = (element for element in elements if element.parent is best.parent)
        selected = [
            element
            for element in siblings
            if element is best or continues_article(element)
        ]
    block_indices = (
        index for element in selected for index in range(element.start, element.end)
    )
    return "\n".join(
        blocks[index].text for index in block_indices if include_mask[index]
    )


def _points(blocks: list[Block]) -> dict[Element, float]:
    scores = defaultdict(float)
    container_cache: dict[Element, Element] = {}
    for block in blocks:
        block_score = (
            1 + sum(map(block.text.count, _COMMAS)) + min(len(block.text) / 100, 3)
        )
        element = block.element
        for weight in _ANCESTOR_WEIGHTS:
            start_element = element
            while element.tag in _CONTENT_TAGS:
                element = container_cache.get(element, element.parent)
            container_cache[start_element] = element
            scores[element] += weight * block_score
            if (element := element.parent) is None:
                break
    return scores


def _enclosing_article(element: Element | None) -> Element | None:
    """Return the nearest enclosing ``article``, if any; it sets the exact extent of the text."""
    while element and element.tag != "article":
        element = element.parent
    return element
