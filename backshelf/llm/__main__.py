"""Run a training-data query on a directory of Parquet tables and write the result under the query's name."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from backshelf.llm import queries
from backshelf.scratch import get_table_size
from backshelf.session import build_session
from backshelf.sources.outputs import OutputFolder

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and print the number of rows written."""
    parser = argparse.ArgumentParser(prog="backshelf.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    options = parser.parse_args(argv)
    output = OutputFolder(build_session(), options.output_path)
    result_df = output.write(
        options.name, QUERIES[options.name](output.spark, options.data_dir)
    )
    print(json.dumps(output.report(n_rows=get_table_size(result_df).n_rows)))


if __name__ == "__main__":
    main()
