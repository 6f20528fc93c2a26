"""Readers for click logs, queue records and the stored tables."""
