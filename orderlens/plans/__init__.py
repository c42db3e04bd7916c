"""Idempotent multi-step jobs that load orders and publish reports."""
