"""Structured Streaming ingestion of landed payment responses."""

from panelkit.streaming.payments import run_payment_stream, state_month_totals, upsert_payment_batch

__all__ = ["run_payment_stream", "state_month_totals", "upsert_payment_batch"]
