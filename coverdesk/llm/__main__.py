"""Run a corpus query from the command line: `python -m coverdesk.llm --help`."""

from coverdesk import cli
from coverdesk.llm import queries

QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.repeated_bytes,
    queries.texts_without_repeats,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.balanced_shards,
)

if __name__ == "__main__":
    cli.main(jobs={query.__name__: query for query in QUERIES})
