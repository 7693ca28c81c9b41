"""Built-in dashboard definitions.

``HEALTH``, ``REMAINING_LIFE`` and ``SPEND`` run on this package's own tables. The rest target other
business domains and use the column names and filter values of their source tables.
``Dashboard.columns`` lists the required columns; ``Dashboard.reading`` maps them to your schema.
"""

from __future__ import annotations

from millwright.dashboards.model import (
    BarChart,
    Dashboard,
    Field,
    ShareChart,
    distinct,
    mean,
    total,
)

_assets = distinct("equipment_id")
HEALTH = Dashboard(
    figures={
        "assets": _assets,
        "critical": _assets.where("status", "CRITICAL"),
        "warning": _assets.where("status", "WARNING"),
        "avg_health": mean("health_score"),
    },
    charts={
        "share": ShareChart("status", _assets),
        "bar": BarChart(
            "equipment_type", mean("health_score"), "status", tie_decimals=None
        ),
    },
)

_days_left = mean("predicted_days_to_failure")
REMAINING_LIFE = Dashboard(
    figures={
        "assets": _assets,
        "imminent": _assets.where("failure_risk", "IMMINENT"),
        "avg_days": _days_left,
        "avg_health": mean("health_score"),
    },
    charts={
        "share": ShareChart("failure_risk", _assets),
        "bar": BarChart(
            "equipment_type", _days_left, "failure_risk", tie_decimals=None
        ),
    },
)

_jobs, _spend = distinct("job"), total("spend")
SPEND = Dashboard(
    figures={
        "jobs": _jobs,
        "emergency_jobs": _jobs.where("work_type", "EMERGENCY"),
        "total_spend": _spend,
        "avg_spend": mean("spend"),
    },
    charts={
        "share": ShareChart("work_type", _spend),
        "bar": BarChart("cause", _spend, "work_type", null_series=False),
    },
    required=("completed_date",),
    fields={
        "job": Field("wo_id"),
        "work_type": Field("wo_type"),
        "cause": Field("root_cause"),
        "spend": Field("cost_usd", cast="DECIMAL(10, 0)"),
    },
)

_shipments = distinct("shipment_id")
SHIPMENTS = Dashboard(
    figures={
        "shipments": _shipments,
        "stuck": _shipments.where("status", "STUCK"),
        "delayed": _shipments.where("status", "DELAYED"),
        "total_value": total("value_usd"),
    },
    charts={
        "bar": BarChart("carrier_name", _shipments, "status"),
        "share": ShareChart("status", _shipments),
    },
)

_products = distinct("product_id")
DEMAND = Dashboard(
    figures={
        "products": _products,
        "stockout": _products.where("risk_level", "STOCKOUT"),
        "overstock": _products.where("risk_level", "OVERSTOCK"),
        "value_at_risk": total("value_at_risk"),
    },
    charts={
        "share": ShareChart("risk_level", _products),
        "bar": BarChart("category", total("value_at_risk"), "risk_level"),
    },
)

PORTS = Dashboard(
    figures={
        "terminals": distinct("terminal_name"),
        "vessels_berthed": total("vessels_berthed"),
        "vessels_waiting": total("queue_depth"),
        "avg_utilization": mean("utilization_pct"),
    },
    charts={
        "utilization_bar": BarChart("terminal_name", mean("utilization_pct")),
        "wait_bar": BarChart("terminal_name", mean("avg_wait_hours")),
    },
)

_events = distinct("event_id")
COMPLIANCE = Dashboard(
    figures={
        "events": _events,
        "high_severity": _events.where("severity", "HIGH"),
        "flagged": _events.where("status", "FLAGGED"),
        "employees": distinct("employee_name"),
    },
    charts={
        "bar": BarChart("event_type", _events, "severity"),
        "share": ShareChart("status", _events),
    },
)

_payments = distinct("payment_id")
PAYMENTS = Dashboard(
    figures={
        "payments": _payments,
        "total_amount": total("amount_sgd"),
        "sla_breaches": _payments.where("sla_status", "BREACHED"),
        "avg_latency": mean("settlement_latency_seconds"),
    },
    charts={
        "bar": BarChart("corridor", total("amount_sgd")),
        "share": ShareChart("settlement_status", _payments),
    },
)

INVENTORY = Dashboard(
    figures={
        "products": _products,
        "stockout": _products.where("inventory_status", "STOCKOUT"),
        "healthy": _products.where("inventory_status", "HEALTHY"),
        "total_value": total("inventory_value"),
    },
    charts={
        "share": ShareChart("inventory_status", _products),
        "bar": BarChart("category", total("inventory_value")),
    },
)

_customers = distinct("customer_id")
CUSTOMERS = Dashboard(
    figures={
        "customers": _customers,
        "champions": _customers.where("customer_segment", "Champions"),
        "at_risk": _customers.where("customer_segment", "At Risk"),
        "avg_spend": mean("lifetime_spend"),
    },
    charts={
        "share": ShareChart("customer_segment", _customers),
        "bar": BarChart("tier", mean("lifetime_spend"), tie_decimals=None),
    },
)

MERCHANDISING = Dashboard(
    figures={
        "products": _products,
        "avg_margin": mean("gross_margin_pct"),
        "total_revenue": total("total_revenue"),
        "units_sold": total("total_quantity"),
    },
    charts={
        "revenue_bar": BarChart("category", total("total_revenue")),
        "margin_bar": BarChart("category", mean("gross_margin_pct")),
    },
)

CHANNELS = Dashboard(
    figures={
        "orders": total("order_count"),
        "total_revenue": total("revenue"),
        "avg_order_value": mean("aov"),
        "avg_items": mean("avg_items"),
    },
    charts={
        "share": ShareChart("channel_name", total("revenue")),
        "bar": BarChart("channel_name", mean("aov")),
    },
)

_claims = distinct("claim_id")
CLAIMS = Dashboard(
    figures={
        "claims": _claims,
        "pending": _claims.where("status", "Pending"),
        "total_amount": total("claim_amount"),
        "avg_premium": mean("premium"),
    },
    charts={
        "bar": BarChart("country", _claims, "claim_type"),
        "share": ShareChart("policy_type", _claims),
    },
)

_alerts = distinct("alert_id")
TRADE_SURVEILLANCE = Dashboard(
    figures={
        "alerts": _alerts,
        "critical": _alerts.where("severity", "CRITICAL"),
        "in_review": _alerts.where("status", "IN_REVIEW"),
        "avg_fraud_probability": mean("ml_fraud_probability"),
    },
    charts={
        "bar": BarChart("alert_type", _alerts, "severity"),
        "share": ShareChart("status", _alerts),
    },
)

TRIAL_SITES = Dashboard(
    figures={
        "sites": distinct("site_name"),
        "avg_enrolment": mean("enrollment_rate_pct"),
        "avg_screen_fail": mean("screen_fail_pct"),
        "avg_retention": mean("retention_rate"),
    },
    charts={
        "bar": BarChart("site_name", mean("enrollment_rate_pct")),
        "share": ShareChart("country", distinct("site_name")),
    },
)

RADIOLOGY = Dashboard(
    figures={
        "studies": total("studies_completed"),
        "avg_turnaround": mean("avg_tat_minutes"),
        "sla_breaches": total("tat_sla_breach_count"),
        "modalities": distinct("modality"),
    },
    charts={
        "turnaround_bar": BarChart("modality", mean("avg_tat_minutes")),
        "breach_bar": BarChart("modality", total("tat_sla_breach_count")),
    },
)

GENOMICS = Dashboard(
    figures={
        "genes": distinct("gene"),
        "patients": total("patient_count"),
        "variants": total("variant_count"),
        "pathogenic": total("pathogenic_count"),
    },
    charts={
        "bar": BarChart("gene", total("variant_count"), "clinical_significance"),
        "share": ShareChart("clinical_significance", total("variant_count")),
    },
)

CARE_QUALITY = Dashboard(
    figures={
        "measures": distinct("measure_name"),
        "avg_compliance": mean("compliance_pct"),
        "gaps": total("gap_count"),
        "patients": total("denominator"),
    },
    charts={
        "compliance_bar": BarChart("measure_name", mean("compliance_pct")),
        "gap_bar": BarChart("measure_name", total("gap_count")),
    },
    required=("compliance_pct",),
)

DASHBOARDS_BY_NAME = {
    "health": HEALTH,
    "remaining_life": REMAINING_LIFE,
    "spend": SPEND,
    "shipments": SHIPMENTS,
    "demand": DEMAND,
    "ports": PORTS,
    "compliance": COMPLIANCE,
    "payments": PAYMENTS,
    "inventory": INVENTORY,
    "customers": CUSTOMERS,
    "merchandising": MERCHANDISING,
    "channels": CHANNELS,
    "claims": CLAIMS,
    "trade_surveillance": TRADE_SURVEILLANCE,
    "trial_sites": TRIAL_SITES,
    "radiology": RADIOLOGY,
    "genomics": GENOMICS,
    "care_quality": CARE_QUALITY,
}


def get_dashboard(name: str) -> Dashboard:
    if name not in DASHBOARDS_BY_NAME:
        raise LookupError(
            f"No dashboard {name!r}; there are {', '.join(DASHBOARDS_BY_NAME)}"
        )
    return DASHBOARDS_BY_NAME[name]
