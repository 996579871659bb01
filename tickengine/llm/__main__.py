"""CLI for the corpus jobs: ``python -m tickengine.llm <job> --data-dir <folder>``."""

from argparse import ArgumentParser

from tickengine.cli import add_table_jobs, main
from tickengine.llm import jobs


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, in pipeline order."""
    parser = ArgumentParser(
        prog="tickengine.llm", description="Prepare text for training."
    )
    corpus_jobs = (
        jobs.article_texts,
        jobs.capture_verdicts,
        jobs.document_languages,
        jobs.repetition_report,
        jobs.duplicate_classes,
        jobs.shared_passages,
        jobs.benchmark_overlap,
        jobs.pseudonymized_documents,
        jobs.packed_pieces,
        jobs.sharded_documents,
    )
    add_table_jobs(parser, corpus_jobs)
    return parser


if __name__ == "__main__":
    main(parser=build_parser())
