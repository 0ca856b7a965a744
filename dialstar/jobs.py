"""Job registry, grouped by subject area."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dialstar.plans.billing import adjustments, audits, invoicing, periods, receivables
from dialstar.plans.kpis import (
    breakdowns,
    concentration,
    daily_run,
    mart,
    network_usage,
    revenue,
    subscriber_base,
)
from dialstar.plans.models import (
    churn,
    forecast,
    fraud,
    lifetime_value,
    payment,
    segments,
)
from dialstar.plans.quality import (
    assignments,
    declared,
    freshness,
    gate,
    integrity,
    plausibility,
    source_counts,
)
from dialstar.plans.staging import cleanse, extract, usage_files
from dialstar.plans.subscribers import (
    changes,
    migration,
    product_base,
    profiles,
    retention,
    shared_numbers,
)
from dialstar.plans.synthetic import customers, source_system, transactions
from dialstar.plans.usage import assurance, records, sketches, traffic
from dialstar.plans.warehouse import (
    audit,
    customer_merge,
    full_load,
    incremental,
    lineage,
    nightly,
)
from dialstar.streaming import (
    active_users,
    load_monitor,
    sessions,
    spend_alerts,
    warehouse_feeds,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Staging": (
        extract.stage_source_tables,
        extract.stage_customer_changes,
        extract.stage_source_deltas,
        usage_files.stage_cdr_files,
        cleanse.cleanse_customer,
        cleanse.cleanse_subscription,
        cleanse.cleanse_billing,
        cleanse.cleanse_usage,
    ),
    "Data quality": (
        gate.staging_quality_gate,
        declared.check_not_null,
        declared.check_unique,
        declared.duplicate_rows,
        declared.check_references,
        declared.check_domain,
        declared.check_bounds,
        assignments.check_assignment_intervals,
        assignments.postpaid_coverage,
        source_counts.source_validation_report,
        source_counts.customer_distribution,
        source_counts.bills_per_customer,
        assignments.product_type_mismatches,
        plausibility.check_business_rules,
        freshness.missed_customer_changes,
        freshness.usage_arrival_delays,
        integrity.check_warehouse_integrity,
    ),
    "Warehouse": (
        full_load.master_etl_load,
        nightly.nightly_warehouse_load,
        incremental.load_increment,
        incremental.incremental_daily_load,
        full_load.load_dim_date,
        full_load.load_dim_product,
        full_load.load_dim_service,
        full_load.load_dim_customer,
        full_load.load_dim_customer_product,
        full_load.load_fact_billing,
        full_load.load_fact_usage,
        full_load.assign_surrogate_keys,
        customer_merge.merge_dim_customer,
        customer_merge.detect_customer_changes,
        audit.load_rejects,
        audit.load_reconciliation,
        lineage.fact_lineage,
        audit.preview_warehouse,
        audit.preview_staging,
    ),
    "KPIs": (
        daily_run.source_to_mart_run,
        mart.refresh_kpi_mart,
        revenue.monthly_arpu,
        revenue.revenue_by_product_region,
        revenue.fiscal_revenue_rollup,
        revenue.revenue_growth,
        concentration.top_customers_by_region,
        concentration.revenue_deciles,
        subscriber_base.monthly_churn_rate,
        subscriber_base.churn_by_product,
        subscriber_base.new_subscribers,
        subscriber_base.subscriber_movement,
        network_usage.minutes_of_use,
        network_usage.data_usage,
        network_usage.usage_by_service,
        breakdowns.arpu_by_segment,
        breakdowns.calendar_activity,
    ),
    "Billing": (
        invoicing.postpaid_billing_run,
        adjustments.late_usage_adjustments,
        periods.billing_periods,
        audits.billing_completeness,
        audits.invoice_amount_audit,
        audits.unbilled_usage,
        receivables.receivables_aging,
        receivables.customer_running_balance,
        receivables.collection_performance,
    ),
    "Subscribers": (
        profiles.customer_360,
        profiles.active_customers,
        profiles.sample_active_customers,
        profiles.dormant_subscribers,
        profiles.subscription_details,
        retention.cohort_retention,
        retention.subscriber_survival,
        product_base.daily_subscriber_base,
        product_base.recurring_fee_movement,
        migration.plan_migration_matrix,
        migration.plan_mix_projection,
        changes.customer_moves,
        changes.reactivated_customers,
        shared_numbers.shared_number_groups,
    ),
    "Usage": (
        records.daily_usage,
        records.rate_usage,
        records.usage_point_in_time,
        assurance.usage_outside_active_life,
        assurance.double_charged_usage,
        assurance.usage_spikes,
        traffic.busy_hour_traffic,
        traffic.peak_concurrent_usage,
        sketches.approx_rolling_active_users,
        sketches.approx_usage_quantiles,
        sketches.approx_heavy_users,
    ),
    "Streaming": (
        warehouse_feeds.stream_daily_usage,
        warehouse_feeds.stream_invoice_upsert,
        warehouse_feeds.stream_dim_customer,
        sessions.stream_usage_sessions,
        active_users.stream_active_users,
        load_monitor.stream_load_monitor,
        spend_alerts.stream_spend_alerts,
    ),
    "Models": (
        churn.predict_churn,
        payment.predict_unpaid_invoices,
        segments.usage_segments,
        forecast.forecast_daily_traffic,
        fraud.usage_fraud_scores,
        lifetime_value.customer_lifetime_value,
    ),
    "Synthetic data": (
        source_system.generate_source_system,
        customers.generate_customers,
        customers.generate_subscriptions,
        transactions.generate_invoices,
        transactions.generate_usage,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
