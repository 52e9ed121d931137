"""Continuous staging and running totals with Structured Streaming."""

from sheaf.streaming.staging import (
    crop_file_stream,
    stage_crop_stream,
    stage_flag_stream,
    stage_temperature_stream,
)
from sheaf.streaming.totals import read_yearly_totals, yearly_totals_stream

__all__ = [
    "crop_file_stream",
    "read_yearly_totals",
    "stage_crop_stream",
    "stage_flag_stream",
    "stage_temperature_stream",
    "yearly_totals_stream",
]
