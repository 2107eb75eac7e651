"""Extract the main text of web pages by removing site templates.

The first pass hashes each page's element subtrees by content, and also hashes those surrounding the
article by structure. Spark counts the hashes per host, and a second pass removes the subtrees that
recur on many of the host's pages. The counting step shuffles only hashes, never the HTML.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from graphweft.llm.html_outline import Outline
from graphweft.llm.html_panels import find_panels
from graphweft.llm.main_text import extract_article_text
from graphweft.llm.urls import url_host
from graphweft.llm.words import split_batches
from graphweft.plans.frames import aggregate, skew_join
from graphweft.plans.scratch import materialize, materialize_result


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count and fraction of a host's pages that must contain a subtree for it to be template."""

    min_pages: int
    min_share: float

    @property
    def condition(self) -> str:
        return f"n_pages >= greatest({self.min_pages}, {self.min_share} * host_pages)"


DEFAULT_TEMPLATE_THRESHOLD = RecurrenceThreshold(min_pages=3, min_share=0.5)
# Articles often share a line or a passage, so a stricter threshold applies inside them.
STRICT_TEMPLATE_THRESHOLD = RecurrenceThreshold(min_pages=5, min_share=0.8)


def detect_site_templates(
    pages: DataFrame,
    page_threshold: RecurrenceThreshold = DEFAULT_TEMPLATE_THRESHOLD,
    article_threshold: RecurrenceThreshold = STRICT_TEMPLATE_THRESHOLD,
) -> DataFrame:
    """Return (host, template, fixed_template) with the content and structural hashes of recurring subtrees.

    Pages are deduplicated by content, and pages without a host are ignored. The length of a host's
    arrays is bounded by its average number of hashes per page divided by `min_share`.
    """

    def build_templates() -> DataFrame:
        pages_with_host = _with_host(pages).where("host != ''").select("host", "html")
        hashed_pages = pages_with_host.mapInArrow(
            _hash_subtrees, "host STRING, page BIGINT, subtrees ARRAY<BIGINT>"
        )
        distinct_pages = materialize(hashed_pages.distinct())
        occurrences = distinct_pages.selectExpr("host", "explode(subtrees) AS subtree")
        counts = aggregate(occurrences, ["host", "subtree"], "count(*) AS n_pages")
        frequent = counts.where(
            f"n_pages >= {min(page_threshold.min_pages, article_threshold.min_pages)}"
        )
        with_host_totals = skew_join(
            frequent,
            aggregate(distinct_pages, ["host"], "count(*) AS host_pages"),
            ["host"],
        )
        return aggregate(
            with_host_totals.where(
                f"{page_threshold.condition} OR {article_threshold.condition}"
            ),
            ["host"],
            f"collect_list(subtree) FILTER (WHERE {page_threshold.condition}) AS template",
            f"collect_list(subtree) FILTER (WHERE {article_threshold.condition}) AS fixed_template",
        )

    return materialize_result(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every (page_id, url, html) row.

    `text` holds the article's blocks in document order, one per line, with character references decoded
    and whitespace collapsed. It is empty if html is null or the page has no article. A page with
    a null url has no template. `templates` defaults to `detect_site_templates(pages)`. Pages are
    never truncated, so each must fit in a task's memory.
    """
    if templates is None:
        templates = detect_site_templates(pages)
    pages_with_templates = (
        _with_host(pages).join(templates, "host", "left").drop("host")
    )
    return pages_with_templates.mapInArrow(
        _extract_text_batches, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "url",
        f"{url_host('url')} AS host",
        "CAST(html AS BINARY) AS html",
    )


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[Outline]:
    return (
        Outline((html or b"").decode(errors="replace"))
        for html in batch["html"].to_pylist()
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        page_hashes, subtree_hashes = [], []
        for page in _parse_outlines(batch):
            page_hashes.append(page.root.fingerprint)
            content_hashes = {
                el.fingerprint for el in page.elements if el.is_block and el.n_chars
            }
            subtree_hashes.append(
                sorted(
                    content_hashes
                    | {panel.shape for panel in find_panels(page) if panel.is_outside}
                )
            )
        subtrees = pa.array(subtree_hashes, pa.list_(pa.int64()))
        yield pa.record_batch(
            {"host": batch["host"], "page": page_hashes, "subtrees": subtrees}
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        rows = zip(
            _parse_outlines(batch),
            batch["template"].to_pylist(),
            batch["fixed_template"].to_pylist(),
        )
        texts = pa.array(
            [
                extract_article_text(
                    page, set(template or ()), set(fixed_template or ())
                )
                for page, template, fixed_template in rows
            ]
        )
        n_chars = pc.utf8_length(texts).cast(pa.int64())
        yield batch.select(["page_id", "url"]).append_column(
            "text", texts
        ).append_column("n_chars", n_chars)
