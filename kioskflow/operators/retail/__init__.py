"""Retail operators: deliveries, demand, the order forecast and derived planning reports."""
