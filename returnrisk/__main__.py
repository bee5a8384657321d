"""Command line: build the feature table, then train and compare the models.

    python -m returnrisk DATA_DIR [--source-type parquet|orc|csv|json|table|jdbc]
                         [--step all|features|refresh|train|score] [--file PATH] [--no-cv]

The source type picks the store the tables are read from; an unknown type
or a missing table stops the run before any work.  ``--step features``
builds and writes model_data_new only; ``--step refresh`` brings it up to date
after the ledger rows in ``--file`` (Parquet) were added to the ledger;
``--step train`` trains and compares on the table as it was saved; ``--step
score`` scores the CSV file of features ``--file`` with the saved model and
exports the flagged rows.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from returnrisk.operators.evaluation import best_model
from returnrisk.operators.scoring import prediction_overview
from returnrisk.plans import queries as q
from returnrisk.plans import saved_table
from returnrisk.sources.tables import MissingSourceError, check_source_type, read_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="returnrisk", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("--source-type", default="parquet")
    parser.add_argument("--step", choices=("all", "features", "refresh", "train", "score"), default="all")
    parser.add_argument("--file", help="delivered ledger rows to refresh with, or features to score")
    parser.add_argument("--no-cv", action="store_true", help="skip five-fold cross-validation")
    args = parser.parse_args(argv)
    if args.step in ("refresh", "score") and not args.file:
        parser.error(f"--step {args.step} needs --file")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    try:
        check_source_type(args.source_type)
    except ValueError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("returnrisk").getOrCreate()
    try:
        if args.step not in ("train", "score"):
            read_tables(spark, args.data_dir, source_type=args.source_type)
    except MissingSourceError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    try:
        if args.step == "refresh":
            changes = saved_table.refresh_feature_table(spark, args.data_dir, spark.read.parquet(args.file))
            print(f"returned items with changed features: {changes.count()}")
            return 0
        if args.step == "score":
            scored = saved_table.score_csv_with_saved_model(spark, args.data_dir, args.file)
            print(prediction_overview(scored).first().asDict())
            return 0
        if args.step == "train":
            metrics = saved_table.train_saved_table(spark, args.data_dir, cross_validation=not args.no_cv)
        else:
            features = q.build_feature_table(spark, args.data_dir, args.source_type)
            if args.step == "features":
                return 0
            prepared, _, _ = q.prepared_table(spark, args.data_dir, args.source_type, features=features)
            metrics = q.compare_on(prepared, cross_validation=not args.no_cv)
    except (MissingSourceError, ValueError) as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    for row in metrics.collect():
        print(row.asDict())
    print("best:", best_model(metrics).first().asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
