"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from quarry.plans import (baskets, breaks, colours, comments, forums, graph, imports, json_comments,
                          orders, pageviews, points, search, temperatures, weather, weblogs, words)
from quarry.streaming import pairs
from quarry.streaming import points as stream_points
from quarry.streaming import weblogs as stream_weblogs

_MODULES = [imports, json_comments, words, comments, search, forums, pageviews, weather, weblogs, graph, orders,
            baskets, breaks, points, colours, temperatures, stream_points, pairs, stream_weblogs]

_NAMES = [
    "raw_import", "comment_json_rows", "word_count", "word_count_normalized", "top_words",
    "subreddit_average", "comment_split", "relative_score", "relative_score_broadcast",
    "subreddit_score_stats", "top_authors", "subreddit_daily_counts", "thread_sizes",
    "comment_reply_depth", "comment_depth_profile", "comment_dedup_latest", "subreddit_top_words",
    "approx_distinct_authors", "author_replies", "rebalance_comments", "comment_search", "related_forums",
    "pagecount_parse", "hourly_max_views", "hourly_top_page", "hourly_top_pages",
    "language_daily_views", "language_top_title", "trending_articles",
    "weather_etl", "temp_range", "temp_range_sql", "weather_monthly_summary",
    "weather_quality_report", "station_yearly_range",
    "load_logs", "host_traffic", "bytes_per_host", "log_correlation", "log_correlation_stored",
    "host_traffic_outliers", "hourly_log_stats", "top_paths", "path_size_percentiles",
    "host_daily_traffic", "host_visits", "log_stream_load", "stream_log_bytes_per_host",
    "stream_hourly_errors",
    "graph_edges", "graph_degree", "graph_components", "graph_triangles", "graph_cycles", "page_rank",
    "bfs_distances", "shortest_path", "bfs_level_sizes",
    "order_parts_report", "orders_denormalize", "order_parts_lookup", "orders_refresh", "parts_bought_together",
    "xy_batch_fit", "stream_parse_xy", "stream_running_sums", "stream_regression",
    "stream_regression_per_topic", "stream_message_dedup", "stream_topic_pairs",
    "colour_label_index", "colour_lab_features", "colour_hsv_features", "colour_classify_rgb",
    "colour_classify_lab", "colour_decision_map", "nearest_colours",
    "tmax_previous_day", "tmax_train", "tmax_train_no_yesterday", "tmax_predict",
    "tmax_feature_importance", "tmax_test_score", "temperature_breaks",
]


def job(name: str) -> Callable:
    """The job function called ``name``."""
    if name not in _NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def names() -> list[str]:
    """Every runnable job name."""
    return list(_NAMES)
