"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

Articles have long, punctuated text on a few tag paths, while menus and notices have short text or links on others.

1. *Aggregate*: sum text length, punctuation and link text for each path from the root to a block.
2. *Smooth*: pool the statistics of paths in the same container, so that headings and lists are kept or dropped
   together with the surrounding paragraphs.
3. *Fuse*: combine the totals and per-block ratios into one score, and propagate it to adjacent containers.
   All sections of an article receive its highest score.
4. *Threshold*: classify paths that score close to the page's highest score as content.

Semantic tags and classes also affect the score: boilerplate is excluded, and articles are weighted higher.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from tilth.llm.html_blocks import HEADINGS, Block, Path, parse_blocks
from tilth.llm.tasks import map_values
from tilth.llm.texts import to_utf8_bytes

CONTENT_THRESHOLD = 0.4
# Sentence and clause punctuation in Latin, Arabic, Devanagari and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।、。，！？"
MAX_LINK_DENSITY = 0.5
ARTICLE_WEIGHT = 400.0
MAIN_WEIGHT = 10.0
HEADLINE_WEIGHT = 4.0
SCORE_PROPAGATION_FACTOR = 0.25


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


def extract_main_text(
    html: Column | str, threshold: float = CONTENT_THRESHOLD
) -> Column:
    """Return the content blocks of a full HTML page, one per line in document order.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed leniently, and run time
    is linear in page length. Paths with tied scores are treated the same, and duplicate blocks are preserved.
    """
    return map_values(
        to_utf8_bytes(html),
        lambda pages: (_extract_page_text(page, threshold) for page in pages),
        "string",
    )


def extract_articles(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Replace the ``html`` column with the ``text`` from ``extract_main_text`` and its length, ``n_chars``.

    Existing ``text`` and ``n_chars`` columns are overwritten. All other columns pass through unchanged, including
    nulls, and duplicate rows are preserved. Empty input yields no rows.
    """
    extracted = pages.withColumn("text", extract_main_text("html", threshold)).drop(
        "html"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _extract_page_text(html: bytes, threshold: float) -> str:
    blocks = parse_blocks(html.decode(errors="replace"))
    scores = _score_paths(blocks)
    min_score = threshold * max(scores.values(), default=0)
    content_mask = [scores.get(block.path, -1) >= min_score for block in blocks]
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, _include_headings(blocks, content_mask))
        if is_content
    )


def _score_paths(blocks: list[Block]) -> dict[Path, float]:
    """Score each path, excluding boilerplate and paths other than ``h1`` that exceed the maximum link density."""
    path_stats: dict[Path, _PathStats] = defaultdict(_PathStats)
    for path, text, link_chars in blocks:
        stats = path_stats[path]
        stats.blocks += 1
        stats.chars += len(text)
        stats.link_chars += link_chars
        stats.marks += sum(map(text.count, PUNCTUATION))

    containers: dict[Path, dict[Path, _PathStats]] = defaultdict(dict)
    for path, stats in path_stats.items():
        if not path.furniture and (
            stats.link_chars <= MAX_LINK_DENSITY * stats.chars or path.tag == "h1"
        ):
            containers[path.box][path] = stats

    lead_container = _find_container_after_headline(
        [
            block.path
            for block in blocks
            if block.path in containers.get(block.path.box, ())
        ]
    )
    scores = _propagate_scores(
        {
            container: _combine_features(list(paths.values()))
            * _container_weight(container, lead_container)
            for container, paths in containers.items()
        }
    )
    scores |= _section_scores(containers, scores)
    return {
        path: scores[container]
        for container, paths in containers.items()
        for path in paths
    }


def _combine_features(path_stats: list[_PathStats]) -> float:
    """Return the geometric mean of text length and punctuation count, each as a total and a maximum per-block ratio."""
    total_chars = sum(stats.chars for stats in path_stats)
    total_punctuation = sum(stats.marks for stats in path_stats)
    chars_per_block = max(stats.chars / stats.blocks for stats in path_stats)
    punctuation_per_block = max(stats.marks / stats.blocks for stats in path_stats)
    return (
        math.prod(
            (
                total_chars,
                chars_per_block,
                1 + total_punctuation,
                1 + punctuation_per_block,
            )
        )
        ** 0.25
    )


def _container_weight(container: Path, lead_container: Path | None) -> float:
    if container.in_article:
        return ARTICLE_WEIGHT
    return (MAIN_WEIGHT if container.in_main else 1) * (
        HEADLINE_WEIGHT if container is lead_container else 1
    )


def _find_container_after_headline(paths: list[Path]) -> Path | None:
    paths_from_headline = dropwhile(lambda path: path.tag != "h1", paths)
    return next(
        (path.box for path in paths_from_headline if path.tag not in HEADINGS), None
    )


def _propagate_scores(scores: dict[Path, float]) -> dict[Path, float]:
    """Raise each container's score towards that of its parent container.

    Text directly inside an ``<article>`` is raised to the full score of its best child container, which it introduces.
    """
    propagated = dict(scores)
    for container, score in scores.items():
        if container.parent and (parent := container.parent.box) in scores:
            propagated[container] = max(
                propagated[container],
                score + SCORE_PROPAGATION_FACTOR * (scores[parent] - score),
            )
            propagated[parent] = max(
                propagated[parent], score if parent.tag == "article" else 0
            )
    return propagated


def _section_scores(
    containers: dict[Path, dict[Path, _PathStats]], scores: dict[Path, float]
) -> dict[Path, float]:
    """Assign each section its article's highest score, so that short and long sections are kept or dropped together.

    Excludes the header around the headline, which holds the byline, and containers that have only headings.
    """
    max_scores: dict[Path | None, float] = defaultdict(float)
    for container, score in scores.items():
        max_scores[container.article] = max(max_scores[container.article], score)
    headline_headers = {
        path.header
        for paths in containers.values()
        for path in paths
        if path.tag == "h1" and path.header
    }
    return {
        container: max_scores[container.article]
        for container, paths in containers.items()
        if container.in_article
        and container.header not in headline_headers
        and any(path.tag not in HEADINGS for path in paths)
    }


def _include_headings(blocks: list[Block], content_mask: list[bool]) -> list[bool]:
    """Extend the mask to headings that introduce content, as they are too short to score in their own container."""
    content_mask = content_mask.copy()
    content_follows = False
    for i, (path, _, _) in reversed(list(enumerate(blocks))):
        if path.tag in HEADINGS and not path.furniture and not content_mask[i]:
            introduces_content = (
                content_mask[i + 1 : i + 2] == [True] and blocks[i + 1].path.tag != "h1"
            )
            is_headline = path.tag == "h1" and (path.in_article or path.in_main)
            content_mask[i] = introduces_content or is_headline and content_follows
        content_follows |= content_mask[i]
    return content_mask
