"""DataFrame transformations that are independent of where their input is stored.

Most are lazy. Those that rank, iterate or reuse a result materialize it in the workspace first.
"""
