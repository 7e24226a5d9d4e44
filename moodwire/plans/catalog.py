"""Registry of all jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    case_reports,
    daily_run,
    evaluation,
    replays,
    sentiment,
    training_data,
    tweet_collection,
    word_clouds,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        case_reports.global_totals_report,
        case_reports.summary_country_records,
        case_reports.state_feed_records,
        case_reports.timeline_feed_records,
        case_reports.country_confirmed_report,
        case_reports.world_case_map,
        case_reports.newest_state_records,
        case_reports.state_case_map,
        case_reports.cases_by_date,
        case_reports.cases_vs_recovered,
        case_reports.timeline_typed_counts,
        case_reports.current_cases_by_date,
        case_reports.state_reports_sorted,
        case_reports.latest_per_state,
        case_reports.state_daily_new_cases,
        case_reports.feed_document_check,
        case_reports.summary_totals_check,
        case_reports.unmatched_region_names,
        case_reports.country_latest_upsert,
        case_reports.timeline_revision_upsert,
        tweet_collection.flatten_statuses,
        tweet_collection.decode_status_text,
        tweet_collection.track_keywords,
        tweet_collection.status_filter_flags,
        tweet_collection.collect_tweets_batch,
        tweet_collection.tweet_csv_export,
        tweet_collection.tweet_csv_profile,
        tweet_collection.collection_funnel,
        tweet_collection.author_filter_profile,
        tweet_collection.collection_outages,
        tweet_collection.approx_daily_reach,
        tweet_collection.tweets_vs_cases_daily,
        replays.status_stream,
        replays.quarantine_bad_records,
        replays.collect_tweets_stream,
        replays.collect_tweets_resume,
        replays.monitored_collection,
        replays.stream_tweet_upsert,
        replays.stream_score_tweets,
        replays.stream_word_counts,
        replays.stream_keyword_windows,
        replays.stream_state_map,
        word_clouds.remove_pattern,
        word_clouds.normalize_tweet_text,
        word_clouds.original_archived_tweets,
        word_clouds.clean_tweets,
        word_clouds.remove_stopwords,
        word_clouds.word_frequencies,
        word_clouds.word_cloud_top_words,
        word_clouds.word_cloud_phrases,
        word_clouds.statuses_to_word_cloud,
        word_clouds.daily_top_words,
        word_clouds.words_by_polarity,
        word_clouds.approx_top_words,
        training_data.training_file_load,
        training_data.labelled_file_import,
        training_data.training_row_counts,
        training_data.index_labels,
        training_data.random_split,
        training_data.tokenize_posts,
        training_data.hashed_term_counts,
        training_data.bucket_idf,
        training_data.tfidf_features,
        sentiment.sentiment_model_search,
        sentiment.sentiment_holdout_report,
        sentiment.saved_model_report,
        sentiment.score_tweets,
        sentiment.logistic_regression_holdout,
        sentiment.random_forest_holdout,
        sentiment.naive_bayes_holdout,
        sentiment.naive_bayes_model,
        sentiment.naive_bayes_scores,
        sentiment.sentiment_token_effects,
        sentiment.daily_sentiment_trend,
        sentiment.sentiment_word_clouds,
        sentiment.logistic_regression_weights,
        sentiment.logistic_training_curve,
        evaluation.correct_incorrect,
        evaluation.actual_vs_predicted,
        evaluation.hard_label_areas,
        evaluation.misclassified_posts,
        evaluation.score_auc,
        evaluation.binned_score_auc,
        evaluation.roc_pr_curve,
        evaluation.model_leaderboard,
        daily_run.run_all_jobs,
    )
}
