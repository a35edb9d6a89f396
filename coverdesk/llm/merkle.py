"""Merkle tree document fingerprints, computed using only built-in Spark functions.

The root hashes the sections, each section hashes its paragraphs, and each paragraph hashes its
sentences. Equal roots mean equal texts, and traversing differing branches finds edited paragraphs.

Each line is a paragraph. A section ends at a blank line or at a content-defined boundary, chosen by
paragraph hash about once every `SECTION_PARAGRAPHS` paragraphs, so that an insertion doesn't shift
all later sections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.expressions import let
from coverdesk.operators.joins import join_aggregates

SECTION_PARAGRAPHS = 8

# Matches through the next run of sentence terminators. The matches cover the whole paragraph.
_SENTENCE = "[^.!?。！？]*+[.!?。！？]++|[^.!?。！？]++"


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children.cast("array<string>"), ","), 256)


def _build_paragraph_node(line: Column) -> Column:
    leaves = F.transform(
        F.regexp_extract_all(line, F.lit(_SENTENCE), 0), lambda s: F.xxhash64(s)
    )
    return let(
        leaves,
        lambda h: F.struct(_hash_children(h).alias("hash"), h.alias("sentences")),
    )


def _build_sections(paragraphs: Column) -> Column:
    num_paragraphs = F.size(paragraphs)

    def is_section_end(position: Column) -> Column:
        paragraph = F.element_at(paragraphs, position)
        is_hash_boundary = F.hash(paragraph["hash"]) % SECTION_PARAGRAPHS == 0
        return (
            (position == num_paragraphs)
            | (F.size(paragraph["sentences"]) == 0)
            | is_hash_boundary
        )

    def build_section(start: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, start + 1, end - start),
            lambda children: F.struct(
                _hash_children(children["hash"]).alias("hash"),
                start.alias("first_paragraph"),
                children.alias("paragraphs"),
            ),
        )

    def split_at_boundaries(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: build_section(F.nvl(F.get(ends, i - 1), F.lit(0)), end)
        )

    return let(
        F.filter(F.sequence(F.lit(1), num_paragraphs), is_section_end),
        split_at_boundaries,
    )


def build_merkle_tree(text: Column) -> Column:
    """Build the full text's tree as a hex `root` and its `sections`, treating null as empty."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return let(
        let(paragraphs, _build_sections),
        lambda sections: F.struct(
            _hash_children(sections["hash"]).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two trees' distinct leaves, from 0 to 1.

    The root counts as an extra leaf, so only identical texts score 1.
    """

    def get_leaves(tree: Column) -> Column:
        return F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])

    intersection_size = F.size(F.array_intersect(get_leaves(left), get_leaves(right)))
    union_size = F.size(F.array_union(get_leaves(left), get_leaves(right)))
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        intersection_size / (union_size + 1)
    )


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add or overwrite `tree` (the Merkle tree of `text`) and `fingerprint` (its root hash).

    Null and empty texts have the same fingerprint. All rows are preserved, including duplicates and
    regardless of id.
    """
    trees_df = docs_df.withColumn("tree", build_merkle_tree(F.col("text")))
    return trees_df.withColumn("fingerprint", F.col("tree.root"))


def _find_unmatched_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes whose `hash` appears in only one version of their document."""
    presence_df = nodes_df.groupBy("doc_id", "hash").agg(
        (F.bool_and("is_new") == F.bool_or("is_new")).alias("one_sided")
    )
    return join_aggregates(
        nodes_df, presence_df.where("one_sided"), ["doc_id", "hash"], "left_semi"
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two corpus versions, using only `doc_id` and `tree`.

    Returns `doc_id`, `change` ('removed' or 'added'), and the zero-based `section` and `paragraph`
    indices in the version containing the paragraph. Only differing branches are expanded, so a
    paragraph that only moves within them is not reported. A document present in only one version is
    added or removed in full. Rows with the same id, including null, are treated as one document.
    """
    version_dfs = [
        df.select("doc_id", F.lit(is_new).alias("is_new"), "tree.*")
        for is_new, df in ((False, old_df), (True, new_df))
    ]
    roots_df = _find_unmatched_nodes(
        version_dfs[0].union(version_dfs[1]).withColumnRenamed("root", "hash")
    )
    exploded_df = roots_df.select(
        "doc_id", "is_new", F.posexplode("sections").alias("section", "node")
    )
    sections_df = _find_unmatched_nodes(
        exploded_df.select("doc_id", "is_new", "section", "node.*")
    )
    exploded_df = sections_df.select(
        "*", F.posexplode("paragraphs.hash").alias("place", "leaf")
    )
    return _find_unmatched_nodes(exploded_df.withColumn("hash", F.col("leaf"))).select(
        "doc_id",
        F.when(F.col("is_new"), "added").otherwise("removed").alias("change"),
        "section",
        (F.col("first_paragraph") + F.col("place")).alias("paragraph"),
    )
