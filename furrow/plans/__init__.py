"""Batch jobs: audits, reports and table maintenance."""
