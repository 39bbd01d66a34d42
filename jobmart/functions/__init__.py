"""Scalar column functions used by the loads and reports."""

from jobmart.functions.cleanse import (
    NA, as_float, conform, epoch_seconds, epoch_to_timestamp, fill_text, fits_int, midpoint,
    number_value, replace_sentinels, size_band, truncated, utc_date, utc_date_of_seconds,
    utc_month_of_epoch_millis)

__all__ = [
    "NA", "as_float", "conform", "epoch_seconds", "epoch_to_timestamp", "fill_text", "fits_int",
    "midpoint", "number_value", "replace_sentinels", "size_band", "truncated", "utc_date",
    "utc_date_of_seconds", "utc_month_of_epoch_millis"]
