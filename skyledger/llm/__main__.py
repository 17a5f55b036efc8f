"""Run a corpus query on a directory of input tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.simhash_components,
        queries.minhash_classes,
        queries.deduplicated_passages,
        queries.token_file_digests,
        queries.benchmark_leaks,
        queries.sampled_pieces,
        queries.sentence_token_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args(argv)
    QUERIES[options.name](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
