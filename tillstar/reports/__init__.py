"""Analytical reports on the warehouse data.

Most reports take facts with business keys and dimension attributes. These can be built from the
extracts with ``star.facts.source_facts``, or read from the published star schema with
``Warehouse.read``.
"""
