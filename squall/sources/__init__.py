"""Readers for the job inputs: Parquet tables, the payments topic, landing files, CSV."""

from squall.sources.files import LANDING_SCHEMA, csv_scan_infer, landing_files, landing_stream
from squall.sources.kafka import (ENVELOPE_SCHEMA, envelope_file_stream, kafka_batch,
                                  kafka_offset_range, kafka_stream, offset_specs)
from squall.sources.tables import read_table, table_path, table_stream

__all__ = ["read_table", "table_path", "table_stream", "ENVELOPE_SCHEMA", "kafka_batch",
           "kafka_stream", "kafka_offset_range", "offset_specs", "envelope_file_stream",
           "LANDING_SCHEMA", "landing_files", "landing_stream", "csv_scan_infer"]
