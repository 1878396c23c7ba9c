"""Retail jobs over purchase and catalog data.

Customer metrics are computed after promotions and product metrics before them: discounts do not
reduce product revenue, and free gifts do not count as sales. Lines are not deduplicated.
"""
