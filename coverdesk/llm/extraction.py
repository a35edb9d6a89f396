"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density.
Prose is labelled good; lists of links and keywords are labelled bad. The second pass resolves
blocks that are too short to classify from their nearest good or bad neighbours. Python only parses
the HTML into blocks; both passes are Spark expressions over a page's array of blocks, so there is
no shuffle.

Semantic markup is used where available. Boilerplate such as menus and comments is labelled bad, as
is content outside a marked article. Article boundaries count as good neighbours, and inside the
article low stop word density alone never makes a block bad.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.expressions import let
from coverdesk.llm.html_blocks import BLOCK_TYPE, page_blocks
from coverdesk.llm.tasks import make_text_udf

# The most common function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it its not of on or she that the
    their they this to was we were which will with you

    als am auch auf aus bei das dem den der des die ein eine er es für im in ist mit nach nicht
    sich sie sind und von war wie zu

    à au avec ce dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui se
    sont sur un une

    al como con de del el en es la las lo los más no para pero por que se su sus un una y
    """.split())

# Block labels are single characters so that a page's labels can be processed as one string.
GOOD, BAD, NEAR_GOOD, SHORT, HEADING = "GBNSH"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are ratios from 0 to 1."""

    stop_words: Collection[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.66

    def _stop_density(self, text: Column) -> Column:
        def compute_density(words: Column) -> Column:
            matched_stop_words = F.filter(
                words, lambda word: word.isin(sorted(self.stop_words))
            )
            return F.size(matched_stop_words) / F.greatest(F.size(words), F.lit(1))

        return let(
            F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0),
            compute_density,
        )

    def label(self, block: Column, article_zone: Column) -> Column:
        """Return the block's first-pass label. `article_zone` is 0 if no article is marked up."""
        length = F.length(block["text"])
        in_article = (article_zone > 0) & (block["zone"] == article_zone)
        article_link_threshold = F.when(in_article, self.max_link_density_in_article)
        link_threshold = article_link_threshold.otherwise(self.max_link_density)

        def classify_by_stop_density(density: Column) -> Column:
            return (
                F.when(
                    (density >= self.high_stop_density) & (length > self.long_length),
                    GOOD,
                )
                .when((density >= self.low_stop_density) | in_article, NEAR_GOOD)
                .when(length > self.long_length, BAD)
                .otherwise(SHORT)
            )

        return (
            F.when(block["furniture"], BAD)
            .when(length == 0, GOOD)
            .when(block["heading"] & (in_article | (block["link_chars"] == 0)), HEADING)
            .when(
                (block["zone"] < article_zone)
                | (block["link_chars"] > link_threshold * length),
                BAD,
            )
            .when((length < self.short_length) | block["text"].contains("©"), SHORT)
            .otherwise(let(self._stop_density(block["text"]), classify_by_stop_density))
        )


def _resolve_ambiguous_labels(labels: Column) -> Column:
    """Resolve each of a page's ambiguous labels to good or bad (the second pass).

    A run of ambiguous labels takes its neighbours' label if they agree. Otherwise the good label
    extends to the farthest near-good block, or backwards to a heading. If the page has no good
    blocks, near-good blocks are promoted to good.
    """
    promoted = F.when(labels.contains(GOOD), labels).otherwise(
        F.translate(labels, NEAR_GOOD, GOOD)
    )
    run_pattern = F.lit(f"[{GOOD}{BAD}][^{GOOD}{BAD}]*")
    label_runs = F.regexp_extract_all(F.concat(F.lit(BAD), promoted), run_pattern, 0)

    def resolve_run(run: Column, next_run: Column) -> Column:
        after_good = run.startswith(GOOD)
        before_good = F.coalesce(next_run.startswith(GOOD), F.lit(False))
        length = F.length(run)
        prefix_length = F.length(F.rtrim(run, F.lit(SHORT + HEADING)))
        suffix_length = F.length(F.ltrim(run, F.lit(BAD + SHORT)))
        return (
            F.when(after_good & before_good, F.repeat(F.lit(GOOD), length))
            .when(
                after_good,
                F.rpad(F.repeat(F.lit(GOOD), prefix_length), length, F.lit(BAD)),
            )
            .when(
                before_good,
                F.lpad(F.repeat(F.lit(GOOD), suffix_length), length, F.lit(BAD)),
            )
            .otherwise(F.repeat(F.lit(BAD), length))
        )

    def resolve_runs(runs: Column) -> Column:
        return F.transform(runs, lambda run, i: resolve_run(run, F.get(runs, i + 1)))

    resolved = let(label_runs, resolve_runs)
    return F.substr(F.array_join(resolved, ""), F.lit(2))


def _extract_main_text(blocks: Column, rules: BlockRules) -> Column:
    def get_content_zone(block: Column) -> Column:
        return F.when(~block["furniture"] & (block["text"] != ""), block["zone"])

    def extract_text(article_zone: Column) -> Column:
        def should_classify(block: Column) -> Column:
            """Skip in-article boilerplate such as ads so it does not affect adjacent labels."""
            in_article = (article_zone > 0) & (block["zone"] >= article_zone)
            return F.when(in_article, ~block["furniture"]).otherwise(
                block["text"] != ""
            )

        def select_good_texts(candidates: Column) -> Column:
            labels = F.array_join(
                F.transform(candidates, lambda b: rules.label(b, article_zone)), ""
            )
            resolved = F.split(let(labels, _resolve_ambiguous_labels), "")
            texts = F.zip_with(
                candidates["text"],
                resolved,
                lambda text, label: F.when(label == GOOD, text),
            )
            return F.array_remove(texts, "")

        return F.array_join(
            let(F.filter(blocks, should_classify), select_good_texts), "\n"
        )

    return let(
        F.coalesce(F.array_max(F.transform(blocks, get_content_zone)), F.lit(0)),
        extract_text,
    )


def with_main_text(pages_df: DataFrame, rules: BlockRules | None = None) -> DataFrame:
    """Add a `text` column with the good blocks of the full `html`, one per line in page order.

    The text is empty if the page is null, empty or has no main text. All rows are preserved,
    including duplicates and regardless of id. An existing `text` column is overwritten.
    """
    fields = {"text": "string", "link_chars": "int32", "zone": "int32"}
    block_type = pa.struct(pa.schema(fields | {"heading": "bool", "furniture": "bool"}))

    def parse_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(page_blocks, html_batch.to_pylist()), pa.list_(block_type))

    blocks = make_text_udf(pages_df.sparkSession, parse_blocks, f"array<{BLOCK_TYPE}>")(
        "html"
    )
    return pages_df.withColumn(
        "text", let(blocks, lambda b: _extract_main_text(b, rules or BlockRules()))
    )
