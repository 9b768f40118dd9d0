"""Analyses and jobs built from the operators, with one package per domain.

Functions take DataFrames. Each package's ``queries`` module runs them on a directory of input tables.
"""
