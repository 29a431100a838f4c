"""Stateful plans: incremental, replay-safe loads and full mart rebuilds.

Each plan writes rows first and progress markers last.  Appends are
anti-joined against what the target already holds, so a rerun after a
crash between the two writes adds nothing twice.
"""
