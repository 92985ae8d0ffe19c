"""Structured Streaming jobs on call records: ingest, delivery and live traffic."""

from recordflow.streaming.delivery import start_delivery
from recordflow.streaming.ingest import AVAILABLE_NOW, start_ingest, stored_records
from recordflow.streaming.traffic import read_traffic, start_traffic

__all__ = ["AVAILABLE_NOW", "read_traffic", "start_delivery", "start_ingest", "start_traffic", "stored_records"]
