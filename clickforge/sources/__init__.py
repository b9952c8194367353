"""Readers and writers for click logs and the records jobs leave behind."""
