"""Command-line interface for importing input tables, running jobs, and managing and querying stores."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cellmill import plans
from cellmill.operators.counting import MULTI_GENE_MODES
from cellmill.plans.fastq import profile_fastq_delivery
from cellmill.plans.inputs import Inputs
from cellmill.plans.mapping import extend_index, index_genome
from cellmill.plans.refresh import FastqRunStore, RunStore
from cellmill.protocol import MAX_GAP_LENGTH, Adapter, GapLimits, Protocol, Trimming
from cellmill.session import build_session
from cellmill.sources.alignment_store import (
    AlignmentStore,
    compact_alignments,
    store_alignments,
    update_alignments,
)
from cellmill.sources.ingest import IMPORTERS, import_table

Job = Callable[..., DataFrame]

_JOB_OPTIONS = ("out_dir", "mode", "modes", "index_fastq", "genome_index")
_DATA_DIR_HELP = "the folder of input tables"


def discover_jobs() -> dict[str, Job]:
    """Return the functions in ``cellmill.plans`` that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for module_info in (
        module for module in modules if not module.name.endswith("_sql")
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to ``--result`` or show its first rows."""
    arguments = _build_parser().parse_args(argv)
    result = arguments.carry_out(arguments)
    if result is None:
        return
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=40)


def _jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _import(arguments: argparse.Namespace) -> None:
    import_table(build_session(), arguments.table, arguments.path, arguments.data_dir)


def _run(arguments: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))
    }
    protocol = _build_protocol(arguments)
    protocol_options = {"adapter": protocol.trimming.adapter, "gaps": protocol.gaps}
    if overrides := {
        name: option for name, option in protocol_options.items() if option
    }:
        options |= {"protocol": protocol} if "protocol" in job_params else overrides
    if unsupported := options.keys() - job_params.keys():
        arguments.refuse(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    return job(build_session(), arguments.data_dir, **options)


def _index(arguments: argparse.Namespace) -> DataFrame:
    return index_genome(build_session(), arguments.data_dir, arguments.index_dir)


def _extend(arguments: argparse.Namespace) -> DataFrame:
    return extend_index(build_session(), arguments.fasta, arguments.index_dir)


def _refresh(arguments: argparse.Namespace) -> DataFrame:
    inputs = Inputs(
        build_session(), arguments.data_dir, genome_index=arguments.genome_index
    )
    store = (FastqRunStore if arguments.fastq else RunStore)(
        inputs.spark, arguments.store_dir
    )
    return store.refresh(
        inputs, arguments.mode or "Uniform", _build_protocol(arguments)
    )


def _scan(arguments: argparse.Namespace) -> DataFrame:
    return profile_fastq_delivery(build_session(), arguments.path)


def _store(arguments: argparse.Namespace) -> DataFrame:
    records = Inputs(build_session(), arguments.data_dir).table("sam_alignments")
    return (update_alignments if arguments.update else store_alignments)(
        records, arguments.store_dir
    ).index


def _compact(arguments: argparse.Namespace) -> DataFrame:
    return compact_alignments(build_session(), arguments.store_dir).index


def _fetch(arguments: argparse.Namespace) -> DataFrame:
    store = AlignmentStore(build_session(), arguments.store_dir)
    return (
        store.region(*arguments.region)
        if arguments.region
        else store.cell(*arguments.cell)
    )


def _build_protocol(arguments: argparse.Namespace) -> Protocol:
    adapter = (
        Adapter(arguments.adapter, arguments.error_rate) if arguments.adapter else None
    )
    gaps = GapLimits(arguments.max_gap) if arguments.max_gap else None
    return Protocol(trimming=Trimming(adapter=adapter), gaps=gaps)


def _region(text: str) -> tuple[str, int, int]:
    if not (match := re.fullmatch("(.+):([0-9]+)-([0-9]+)", text)):
        raise argparse.ArgumentTypeError(f"{text!r} is not CONTIG:START-END")
    return match[1], int(match[2]), int(match[3])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellmill", description="Single-cell small-RNA sequencing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, **options: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, **options)
        subparser.set_defaults(carry_out=handler, refuse=subparser.error)
        return subparser

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--result",
        help="store the result here as Parquet, instead of showing its first rows",
    )
    count_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    count_args.add_argument(
        "--mode",
        choices=MULTI_GENE_MODES,
        nargs="+",
        help="how multi-gene molecules are shared",
    )
    count_args.add_argument(
        "--genome-index",
        help="the folder of a genome index, to use in place of the FASTA",
    )
    count_args.add_argument(
        "--adapter",
        help="trim at this 3' adapter, with errors, instead of at an exact poly-A tail",
    )
    count_args.add_argument(
        "--error-rate",
        type=float,
        default=Adapter.error_rate,
        help="errors per adapter base",
    )
    gap_lengths = range(1, MAX_GAP_LENGTH + 1)
    count_args.add_argument(
        "--max-gap",
        type=int,
        choices=gap_lengths,
        help="allow one indel of up to so many bases",
    )

    add_command("jobs", _jobs, "list the jobs")

    import_parser = add_command(
        "import",
        _import,
        "store files as an input table",
        epilog="\n".join(
            f"{table:20}{expected}" for table, (_, expected) in IMPORTERS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    import_parser.add_argument("table", choices=IMPORTERS, metavar="table")
    import_parser.add_argument("path", help="the file or folder to read")
    import_parser.add_argument("data_dir", help=_DATA_DIR_HELP)

    run_parser = add_command("run", _run, "run a job", parents=[count_args])
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    run_parser.add_argument("--out-dir", help="where the job publishes its files")
    run_parser.add_argument(
        "--modes",
        choices=MULTI_GENE_MODES,
        nargs="+",
        help="as --mode, for quantify_alignments",
    )
    run_parser.add_argument(
        "--index-fastq", action="store_true", help="write FASTQ of the index read too"
    )

    index_parser = add_command(
        "index", _index, "build a genome index", parents=[output_args]
    )
    index_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    index_parser.add_argument("index_dir", help="where the index is kept")

    extend_parser = add_command(
        "extend", _extend, "add contigs to a genome index", parents=[output_args]
    )
    extend_parser.add_argument(
        "fasta", help="a plain or gzipped FASTA file with the new contigs"
    )
    extend_parser.add_argument("index_dir", help="where the index is kept")

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "redo the stored runs whose input has changed",
        parents=[count_args],
    )
    refresh_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    refresh_parser.add_argument(
        "store_dir", help="where the runs' reads and matrices are kept"
    )
    refresh_parser.add_argument(
        "--fastq",
        action="store_true",
        help="take the runs delivered as FASTQ, not as base calls",
    )

    scan_parser = add_command(
        "scan", _scan, "check delivered FASTQ files", parents=[output_args]
    )
    scan_parser.add_argument("path", help="a file, or a folder of files")

    store_parser = add_command(
        "store",
        _store,
        "store alignments so that regions and cells can be fetched",
        parents=[output_args],
    )
    store_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
    store_parser.add_argument("store_dir", help="where the alignments are kept")
    store_parser.add_argument(
        "--update",
        action="store_true",
        help="write only new and changed deliveries; keep the rest",
    )

    compact_parser = add_command(
        "compact",
        _compact,
        "merge the segments of an alignment store",
        parents=[output_args],
    )
    compact_parser.add_argument("store_dir", help="where the alignments are kept")

    fetch_parser = add_command(
        "fetch", _fetch, "fetch stored alignments", parents=[output_args]
    )
    fetch_parser.add_argument("store_dir", help="where the alignments are kept")
    query_group = fetch_parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument("--region", type=_region, metavar="CONTIG:START-END")
    query_group.add_argument("--cell", nargs=2, metavar=("SAMPLE", "BARCODE"))
    return parser
