"""Run a corpus job by name: ``python -m rxsieve.llm``."""

import sys

from rxsieve.cli import main
from rxsieve.llm import queries

_JOBS = (
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.jaccard_groups,
    queries.deduplicated_passages,
    queries.document_sketches,
    queries.source_fingerprints,
    queries.pseudonymised_documents,
    queries.byte_bpe_round_trip,
    queries.packed_pieces,
    queries.packed_conversations,
    queries.token_file_round_trip,
    queries.nearest_embeddings,
    queries.resampled_documents,
    queries.filter_interactions,
)
JOBS = {job.__name__: job for job in _JOBS}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
