"""Business KPIs.

Functions take ``valid_sales``: the valid cleaned sales, left-joined to the dimensions that the KPI needs and
always to the order headers. Cancelled orders are included, and rates are percentages from 0 to 100.
"""
