"""The case reports, collection, cleaning, word cloud and sentiment jobs as one run."""

import inspect
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.execution import map_concurrently
from moodwire.ml.store import save_search
from moodwire.plans import case_reports, replays, sentiment, training_data, word_clouds
from moodwire.plans.inputs import read_archived_tweets
from moodwire.sources.csv_files import write_tweets
from moodwire.sources.tables import store_table
from moodwire.workspace import Materializer, new_scratch_path


def run_and_store(
    job: Callable[..., DataFrame], store: Materializer, *arguments, **options
) -> DataFrame:
    """Run a job and write its result once: a job that has to write anyway is given `store`."""
    if "store" in inspect.signature(job).parameters:
        return job(*arguments, store=store, **options)
    return store(job(*arguments, **options))


def run_all_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the thirteen main jobs, store each result, and list the rows that each one stored.

    A result replaces the content of ``output/<job>``, so a rerun doubles nothing. The winning
    model is left in ``output/model`` and the exported archive in ``output/tweets_csv``; each is
    made once and shared by the jobs that need it. Independent jobs run side by side.
    """
    output = (output or new_scratch_path(spark, "all-jobs")).rstrip("/")
    tweets_csv = f"{output}/tweets_csv"
    model_path = f"{output}/model"
    write_tweets(read_archived_tweets(spark, data_dir), tweets_csv)

    def store(name: str, result: DataFrame) -> DataFrame:
        return store_table(result, f"{output}/{name}", replace=True)

    def counted(name: str, stored: DataFrame) -> DataFrame:
        return stored.select(
            F.lit(name).alias("job"), F.count("*").alias("output_rows")
        )

    def keep(name: str, result: DataFrame) -> DataFrame:
        return counted(name, store(name, result))

    def run(job: Callable[..., DataFrame], **options) -> DataFrame:
        name = job.__name__
        return counted(
            name, run_and_store(job, partial(store, name), spark, data_dir, **options)
        )

    def run_sentiment_jobs() -> DataFrame:
        searched, report = sentiment.search_and_evaluate(spark, data_dir)
        save_search(spark, searched, model_path, replace=True)
        return (
            keep("sentiment_model_search", searched.leaderboard)
            .union(keep("sentiment_holdout_report", report))
            .union(
                run(
                    sentiment.score_tweets, tweets_csv=tweets_csv, model_path=model_path
                )
            )
        )

    steps = [
        run_sentiment_jobs,
        partial(run, case_reports.global_totals_report),
        partial(run, case_reports.country_confirmed_report),
        partial(run, case_reports.world_case_map),
        partial(run, case_reports.cases_by_date),
        partial(run, case_reports.cases_vs_recovered),
        partial(run, case_reports.state_case_map),
        partial(run, replays.collect_tweets_stream),
        partial(run, word_clouds.clean_tweets, tweets_csv=tweets_csv),
        partial(run, word_clouds.word_cloud_top_words, tweets_csv=tweets_csv),
        partial(run, training_data.training_file_load),
    ]
    return reduce(DataFrame.union, map_concurrently(spark, lambda step: step(), steps))
