"""Readers and stagers for the daily inputs: transaction files, spreadsheets, source extracts."""
