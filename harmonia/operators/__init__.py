"""Reusable table operators: versions, rules, vocabularies, joins, spans, shaping."""
