"""Count the triangles in an edge list: `python -m trefoil COLORS REPETITIONS MODE PATH`."""

import argparse
import json
import time
from collections.abc import Sequence

from trefoil.functions.coloring import DEFAULT_PRIME
from trefoil.operators.reports import report_edge_list
from trefoil.operators.trials import METHODS
from trefoil.session import build_session
from trefoil.sources.tables import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the counting job and print its report as one line of JSON."""
    parser = argparse.ArgumentParser(
        prog="trefoil", description="Count a graph's triangles."
    )
    parser.add_argument(
        "colors", type=_positive_int, help="a trial keeps 1/colors of the edges"
    )
    parser.add_argument(
        "repetitions", type=_positive_int, help="trials, each with its own colouring"
    )
    parser.add_argument(
        "mode", type=int, choices=(0, 1), help="0 estimates, 1 counts exactly"
    )
    parser.add_argument("path", help="file, folder or glob of 'integer,integer' lines")
    parser.add_argument("--seed", type=int, help="makes the estimate repeatable")
    parser.add_argument(
        "--prime", type=int, default=DEFAULT_PRIME, help="the hash's modulus"
    )
    parser.add_argument("--output", help="new folder for the report as a Parquet table")
    args = parser.parse_args(argv)

    spark = build_session()
    start_time = time.perf_counter()
    report = report_edge_list(
        spark,
        args.path,
        args.colors,
        args.repetitions,
        METHODS[args.mode],
        args.seed,
        args.prime,
    )
    if args.output:
        report = save_table(report, args.output)
    result = report.first().asDict()
    print(
        json.dumps(
            {**result, "milliseconds": int(1000 * (time.perf_counter() - start_time))}
        )
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, not {text!r}"
        )
    return int(text)


if __name__ == "__main__":
    main()
