"""Readers for raw archive files, landed JSON payloads and the stored layers."""
