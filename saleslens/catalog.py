"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saleslens.plans.customers import locations, spend, value
from saleslens.plans.estimates import customers, payments
from saleslens.plans.intake import records, validation
from saleslens.plans.loading import (
    archive,
    consolidation,
    daily_totals,
    history,
    warehouse,
)
from saleslens.plans.models import (
    amount_limits,
    anomalies,
    customer_return,
    forecast,
    price_tiers,
    segments,
)
from saleslens.plans.publishing import batches, export, publish
from saleslens.plans.quality import (
    amendments,
    completeness,
    countries,
    double_charges,
    feeds,
    profiles,
)
from saleslens.plans.sales import geography, percentiles, rankings, trends
from saleslens.plans.summary import country_summary, reliability
from saleslens.plans.topics import (
    backup,
    capacity,
    partitions,
    positions,
    time_range,
    timeliness,
)
from saleslens.streaming import (
    alerts,
    broker_check,
    confirmations,
    landing,
    net_totals,
    sessions,
    totals,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        country_summary.country_summary_console,
        country_summary.country_summary_csv,
        country_summary.country_summary_topic,
        country_summary.summary_topic_readback,
        country_summary.country_summary_all_sinks,
        reliability.summary_overstatement,
        reliability.daily_sales_completeness,
        export.export_payments_sorted_csv,
        publish.backfill_history_to_topic,
        batches.publish_in_bounded_batches,
        records.decode_payment_messages,
        records.count_payment_records,
        records.latest_payment_versions,
        validation.validate_payment_messages,
        validation.validate_payment_files,
        archive.land_payments_by_day,
        daily_totals.refresh_daily_totals,
        history.upsert_payment_history,
        consolidation.consolidate_payment_feeds,
        warehouse.load_sales_star_schema,
        capacity.topic_peak_rates,
        capacity.topic_compaction_preview,
        partitions.topic_partition_audit,
        positions.resume_from_committed_offsets,
        positions.consumer_backlog,
        backup.backup_and_restore_topic,
        time_range.replay_time_range,
        timeliness.late_message_audit,
        timeliness.lateness_limit_costs,
        timeliness.payment_delay_by_day,
        amendments.payment_corrections,
        amendments.refund_matches,
        completeness.payment_id_gaps,
        completeness.complete_messages_from_files,
        countries.merge_country_spellings,
        countries.infer_missing_country,
        double_charges.double_charge_candidates,
        feeds.reconcile_files_with_topic,
        feeds.redelivered_files,
        profiles.payload_field_profile,
        profiles.payment_column_profile,
        geography.country_totals,
        geography.payments_with_country_totals,
        geography.geography_rollup,
        percentiles.amount_percentiles_by_country,
        rankings.number_payments_in_country,
        rankings.first_payment_per_country,
        rankings.largest_payments,
        rankings.monthly_country_ranking,
        rankings.top_customers_per_country,
        trends.sliding_totals_by_payment_date,
        trends.daily_country_trend,
        trends.daily_order_anomaly_scores,
        trends.peak_window_per_country,
        locations.customer_location_history,
        spend.customer_running_spend,
        value.customer_value_ranking,
        value.customer_cohort_retention,
        customers.approx_customers_per_country,
        customers.approx_rolling_customers,
        customers.approx_heavy_customers,
        payments.approx_amount_quantiles,
        payments.sample_payments_by_country,
        amount_limits.clipped_amount_limits,
        anomalies.payment_anomaly_scores,
        customer_return.predict_customer_return,
        forecast.forecast_country_sales,
        price_tiers.amount_tiers,
        segments.customer_segments,
        alerts.stream_customer_velocity,
        alerts.stream_unusual_amounts,
        broker_check.secured_broker_round_trip,
        confirmations.stream_file_confirmations,
        landing.stream_land_with_dead_letters,
        landing.stream_drop_resends,
        landing.stream_current_payments,
        sessions.stream_customer_sessions,
        sessions.stream_country_silences,
        totals.stream_hourly_totals_upsert,
        totals.stream_country_totals_two_topics,
        net_totals.stream_net_country_totals,
        windows.sliding_summary_stream,
        windows.sliding_totals_restart,
        windows.stream_closed_windows_topic,
        windows.stream_window_leaders,
        windows.stream_approx_window_customers,
    )
}
