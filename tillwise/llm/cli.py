"""Apply one text operator to a Parquet table, and write its whole result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tillwise.llm import (
    bpe,
    chat,
    exact_dedup,
    language,
    mixing,
    quality,
    repeats,
    secret_scan,
    simhash,
    spotsigs,
)
from tillwise.session import build_session
from tillwise.sources import files


def _filter_by_quality(
    documents: DataFrame, labels: str, threshold: float
) -> DataFrame:
    classifier = quality.QualityClassifier.train(
        documents, documents.sparkSession.read.parquet(labels)
    )
    return classifier.keep_good(documents, threshold)


def _remove_repeats(documents: DataFrame, window: int) -> DataFrame:
    return repeats.RepeatSearch(window).remove(documents)


def _identify_languages(
    documents: DataFrame, labelled: str, penalty: float
) -> DataFrame:
    model = language.train_language_model(documents.sparkSession.read.parquet(labelled))
    return language.identify_languages(documents, model, penalty)


def _scan(documents: DataFrame, reviewed: str, path: str) -> DataFrame:
    findings = documents.sparkSession.read.parquet(reviewed)
    return secret_scan.SecretScanner.train(
        findings, secret_scan.find_frequent_words(documents)
    ).scan(documents, path)


def _mix_sources(documents: DataFrame, weights: str, **settings: float) -> DataFrame:
    return mixing.SourceMix(**settings).apply(
        documents, documents.sparkSession.read.parquet(weights)
    )


def _format_chats(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    if not dict(turns.dtypes).get("parts", "").startswith("array<struct"):
        turns = turns.withColumn(
            "parts", array(chat.content_part("text", text=col("text")))
        )
    return chat.format_chats(turns, trained_roles=trained_roles)


def _encode(documents: DataFrame, ranks: str | None) -> DataFrame:
    return bpe.Tokenizer.load(ranks).encode(documents)


def _decode(encoded: DataFrame, ranks: str | None) -> DataFrame:
    return bpe.Tokenizer.load(ranks).decode(encoded).drop("ids")


def _build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per operator. Options map to the operator's keyword arguments."""
    parser = ArgumentParser(prog="python -m tillwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, operator: Callable[..., DataFrame], summary: str
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(operator=operator)
        subparser.add_argument("table", help="Parquet file or folder to read")
        subparser.add_argument("out", help="new folder for the result")
        return subparser.add_argument

    add_arg = add_command(
        "quality", _filter_by_quality, "keep the documents that a classifier accepts"
    )
    add_arg(
        "--labels",
        required=True,
        help="table of doc_id and quality, 0 or 1, to learn from",
    )
    add_arg(
        "--threshold",
        type=float,
        default=quality.THRESHOLD,
        help="least score that is kept",
    )

    add_arg = add_command(
        "exact-dedup",
        exact_dedup.drop_exact_duplicates,
        "keep one of the documents with equal texts",
    )
    add_arg(
        "--keep",
        choices=["smallest", "largest"],
        default="smallest",
        help="which doc_id stays",
    )

    add_arg = add_command(
        "near-dedup",
        simhash.drop_near_duplicates,
        "keep one of the documents with close fingerprints",
    )
    add_arg(
        "--shingle-words",
        type=int,
        default=simhash.SHINGLE_WORDS,
        help="words per hashed shingle",
    )
    add_arg(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="most bits in which linked ones differ",
    )

    add_arg = add_command(
        "cut-repeats", _remove_repeats, "remove the passages that occur more than once"
    )
    add_arg(
        "--window",
        type=int,
        default=repeats.RepeatSearch.window,
        help="least bytes that count as a repeat",
    )

    add_arg = add_command(
        "match",
        spotsigs.match_documents,
        "group the documents with similar spot signatures",
    )
    add_arg(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard similarity of a link",
    )

    add_arg = add_command(
        "languages",
        _identify_languages,
        "label every text and its spans with their languages",
    )
    add_arg("--labelled", required=True, help="table of text and lang to learn from")
    add_arg(
        "--penalty",
        type=float,
        default=language.SWITCH_PENALTY,
        help="cost of switching the language",
    )

    path_kwargs = {"default": "source", "help": "column that holds a document's path"}
    add_arg = add_command(
        "candidates",
        secret_scan.find_candidates,
        "list possible secrets, in clear, for review",
    )
    add_arg("--path", **path_kwargs)

    add_arg = add_command("secrets", _scan, "report where the documents hold secrets")
    add_arg(
        "--reviewed",
        required=True,
        help="candidates with the added column is_secret, to learn from",
    )
    add_arg("--path", **path_kwargs)

    add_arg = add_command(
        "mix",
        _mix_sources,
        "leave out or repeat documents until the sources have their weights",
    )
    add_arg("--weights", required=True, help="table of source and weight")
    add_arg(
        "--share",
        type=float,
        default=mixing.SourceMix.share,
        help="size of the mix relative to the corpus",
    )
    add_arg(
        "--max-passes",
        type=int,
        default=mixing.SourceMix.max_passes,
        help="most times that a document is taken",
    )
    add_arg("--seed", type=int, default=mixing.SourceMix.seed)

    add_arg = add_command(
        "chats", _format_chats, "format turns that have typed parts, or else a text"
    )
    add_arg(
        "--trained-roles",
        nargs="+",
        default=["assistant"],
        help="roles whose text lies under the loss mask",
    )

    ranks_kwargs = {
        "help": "file of BPE ranks; by default the multilingual one in $TOKENIZER_DIR"
    }
    add_command("encode", _encode, "turn texts into token ids")(
        "--ranks", **ranks_kwargs
    )
    add_command("decode", _decode, "turn token ids into bytes")(
        "--ranks", **ranks_kwargs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in ``argv``, defaulting to the command line. Fail fast if the output path exists."""
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "table", "out")
    )
    spark = build_session()
    if files.exists(spark, output_path):
        raise SystemExit(f"tillwise: {output_path} already exists")
    operator(spark.read.parquet(input_path), **options).write.parquet(output_path)
