"""Billing rules: invoices, collections, cancellations, returns and plan changes.

This package only contains transformations. The jobs that write the results are in
``subtally.plans``.
"""
