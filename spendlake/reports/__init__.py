"""Reports on spending, tenders, suppliers and audit red flags.

Unless documented otherwise, functions expect current records: one row per commitment, tender or bid.
"""
