"""Command line for the batch text commands.

    python -m rivulet <command> (--table PATH --column NAME | --text-dir DIR) --output DIR

Commands: simple-word-count, simple-word-count-chain-mapper, simple-count-sort,
simple-count-sort-chain, simple-file-copy.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rivulet.plans.commands import COMMANDS
from rivulet.sources.text import read_text_dir, text_scan


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet")
    parser.add_argument("command", choices=sorted(COMMANDS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="parquet table holding the text")
    source.add_argument("--text-dir", help="folder of .txt files (not recursive)")
    parser.add_argument("--column", default="body", help="text column of --table (count lines: the line column)")
    parser.add_argument("--id-column", default="file_id", help="file id column of --table for simple-file-copy")
    parser.add_argument("--output", required=True, help="output root; each run writes a new run-<id> folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rivulet {args.command}").getOrCreate()
    if args.table:
        df = spark.read.parquet(args.table)
        text_col, id_col = args.column, args.id_column
    elif args.command == "simple-file-copy":
        # Offsets count from the start of a file, so each file is one row.
        df = read_text_dir(spark, args.text_dir).withColumnRenamed("path", "file_id")
        text_col, id_col = "text", "file_id"
    else:
        df, text_col = text_scan(spark, args.text_dir, glob="*.txt"), "line"
    command = COMMANDS[args.command]
    if args.command == "simple-file-copy":
        run = command(df, args.output, id_col=id_col, body_col=text_col)
    elif args.command == "simple-count-sort":
        run = command(df, args.output, line_col=text_col)
    else:
        run = command(df, args.output, text_col=text_col)
    print(run.folder)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
