"""Reusable DataFrame -> DataFrame operators; keys, rules and types are
parameters, and the tournament pipeline is one configuration of them."""
