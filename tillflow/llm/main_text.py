"""Main text extraction using tag-path ratios (based on Wu, Li, Hu and Wu, 2013 and 2016).

An article's paragraphs share one root-to-leaf path with high text and punctuation density. Both
are summed per path, and the totals and ratios are *fused* into a score. Scores are *smoothed* over
the path tree, which boosts headings, lists and short lines next to high-scoring paths. Blocks whose
path meets a *threshold* are kept as content.

Each page is processed independently, so there is no shuffle and no skew from a dominant host.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import with_struct_fields
from tillflow.llm.html_blocks import HEADING_TAGS, Page, TagPath, parse_page
from tillflow.llm.words import decode_texts, chunk_texts
from tillflow.shipping import ship_library

# Minimum smoothed score for a content path, as a fraction of the page's highest.
SCORE_THRESHOLD = 0.6

# Score multiplier, applied inside <article> or <main> and again near the page's headline.
CONTENT_BOOST = 8

# Added to each path's text length, so that the boost is effective even for very short articles.
PRIOR_CHARS = 10

# Tags, and words in a class, id or role, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_LABELS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Labels that commonly indicate article content, and tags that rarely appear in boilerplate.
CONTENT_LABELS = frozenset(
    "article body caption content entry intro lead paragraph post quote section story text".split()
)
CONTENT_TAGS = frozenset("blockquote figure h1 pre table".split())

# Tags that only structure the text of their enclosing container.
_INNER_TAGS = frozenset(
    "blockquote dd dl figure hgroup li ol p table tbody thead ul".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")


@dataclass
class PathTotals:
    nodes: int = 0
    chars: int = 0
    linked_chars: int = 0
    marks: int = 0

    @property
    def fused(self) -> float:
        """The weighted product of text length, text per node, punctuation and punctuation per node.

        The exponents keep the score roughly linear in text length. Link text is excluded.
        """
        if self.chars == self.linked_chars:
            return 0.0
        text_length = self.chars - self.linked_chars + PRIOR_CHARS
        punctuation = (1 + self.marks) * (1 + self.marks / self.nodes)
        return (
            text_length**0.75 * (text_length / self.nodes) ** 0.25 * punctuation**0.125
        )

    @property
    def is_links(self) -> bool:
        return self.linked_chars > 0.7 * self.chars


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    Blocks are joined with a single space in page order. Null, empty and unparseable pages yield an
    empty string. Duplicate rows are preserved. Other columns pass through, unless an output column
    of the same name replaces them.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("text string, n_chars long")
    def extract(html_batch: pa.Array) -> pa.Array:
        chunks = (decode_texts(html_batch[chunk]) for chunk in chunk_texts(html_batch))
        texts = [html_to_main_text(html) for chunk in chunks for html in chunk]
        columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_chars"])

    return with_struct_fields(pages, extract(F.col("html").cast("string")))


def html_to_main_text(html: str) -> str:
    page = parse_page(html)
    totals = compute_path_totals(page)
    weights = _compute_markup_weights(page, totals)
    smoothed = _smooth_scores(
        page, [weight * path.fused for weight, path in zip(weights, totals)]
    )
    min_score = SCORE_THRESHOLD * max(smoothed)
    texts, precedes_content = [], False
    for block in reversed(page.blocks):
        tag = page.paths[block.path].tag
        if weights[block.path] and (
            tag in HEADING_TAGS or not totals[block.path].is_links
        ):
            if (
                0 < min_score <= smoothed[block.path]
                or tag == "h1"
                and precedes_content
            ):
                texts.append(block.text)
                precedes_content = tag != "h1"
    return " ".join(reversed(texts))


def compute_path_totals(page: Page) -> list[PathTotals]:
    totals = [PathTotals() for _ in page.paths]
    for block in page.blocks:
        total = totals[block.path]
        total.nodes += 1
        total.chars += len(block.text)
        total.linked_chars += block.linked_chars
        total.marks += len(_PUNCTUATION.findall(block.text))
    return totals


def _compute_markup_weights(page: Page, totals: list[PathTotals]) -> list[int]:
    """Weight each path by its markup: 0 for boilerplate, higher for likely content."""
    paths = page.paths
    chars = _sum_subtrees(paths, [total.chars - total.linked_chars for total in totals])
    h1_counts = _sum_subtrees(paths, [path.tag == "h1" for path in paths])
    main_counts = _sum_subtrees(paths, [path.tag == "main" for path in paths])
    allowed, in_article = [True], [False]
    for path_id, path in enumerate(paths[1:], 1):
        wraps_page = (
            main_counts[path_id] or h1_counts[path_id] and 2 * chars[path_id] > chars[0]
        )
        is_boilerplate = (
            _is_boilerplate(path, in_article[path.parent]) and not wraps_page
        )
        allowed.append(allowed[path.parent] and not is_boilerplate)
        in_article.append(in_article[path.parent] or path.tag in ("article", "main"))

    is_headline = [ok and path.tag == "h1" for ok, path in zip(allowed, paths)]
    near_headline = _near_headline(paths, is_headline, chars)
    return [
        ok * CONTENT_BOOST ** (a + b)
        for ok, a, b in zip(allowed, in_article, near_headline)
    ]


def _near_headline(
    paths: list[TagPath], is_headline: list[bool], chars: list[int]
) -> list[bool]:
    """Flag paths in the smallest non-root element with a headline and enough other text."""
    headline_chars = [
        size if headline else 0 for size, headline in zip(chars, is_headline)
    ]
    is_near = [False] * len(paths)
    for path_id in range(len(paths) - 1, 0, -1):
        is_near[path_id] = 0 < 2 * headline_chars[path_id] <= chars[path_id]
        headline_chars[paths[path_id].parent] += (
            0 if is_near[path_id] else headline_chars[path_id]
        )
    for path_id, path in enumerate(paths):
        is_near[path_id] = is_near[path_id] or is_near[path.parent]
    return is_near


def _is_boilerplate(path: TagPath, in_article: bool) -> bool:
    markers = (path.labels & BOILERPLATE_LABELS) | ({path.tag} & BOILERPLATE_TAGS)
    allow_header = in_article or not path.labels.isdisjoint(
        ("article", "entry", "post", "story")
    )
    return bool(markers - {"header"} if allow_header else markers)


def _sum_subtrees(paths: list[TagPath], values: list[int]) -> list[int]:
    sums = list(values)
    for path_id in range(len(paths) - 1, 0, -1):
        sums[paths[path_id].parent] += sums[path_id]
    return sums


def _smooth_scores(page: Page, scores: list[float]) -> list[float]:
    """Sum path scores per container and propagate each sum to the container's descendants.

    Propagation stops at a boundary: a labelled ``<div>`` with no content signals.
    """
    paths, max_score = page.paths, max(scores)
    signals = [
        score == max_score or path.tag in CONTENT_TAGS
        for path, score in zip(paths, scores)
    ]
    is_boundary = [
        path.tag == "div"
        and bool(path.labels)
        and not (path.labels & CONTENT_LABELS or n_signals)
        for path, n_signals in zip(paths, _sum_subtrees(paths, signals))
    ]
    containers = _find_containers(page, is_boundary)
    pooled = [0.0] * len(paths)
    for container, score in zip(containers, scores):
        pooled[container] += score
    inherited = [0.0]
    for path_id, path in enumerate(paths[1:], 1):
        inherited.append(
            max(pooled[path_id], 0 if is_boundary[path_id] else inherited[path.parent])
        )
    return [
        max(score, pooled[container]) for score, container in zip(inherited, containers)
    ]


def _find_containers(page: Page, is_boundary: list[bool]) -> list[int]:
    """Return the path ID of each path's enclosing ``<article>``, or else its nearest container.

    Repeated text-only ``<div>`` elements are treated as paragraphs, except directly under the
    root, where siblings are unrelated.
    """
    containers = [0]
    articles = [0]
    parents = {path.parent for path in page.paths}
    for path_id, path in enumerate(page.paths[1:], 1):
        outer_article = 0 if is_boundary[path_id] else articles[path.parent]
        articles.append(path_id if path.tag == "article" else outer_article)
        is_paragraph = (
            page.elements[path_id] > 1 and path_id not in parents and path.parent
        )
        if articles[path_id]:
            containers.append(articles[path_id])
        elif (
            path.tag in ("main", "section", "td")
            or path.tag == "div"
            and not is_paragraph
        ):
            containers.append(path_id)
        elif page.paths[path.parent].tag in _INNER_TAGS:
            containers.append(containers[path.parent])
        else:
            containers.append(path_id if is_boundary[path_id] else path.parent)
    return containers
