"""Deployable job entry points. Every ``start_*`` function returns its running streaming query."""
