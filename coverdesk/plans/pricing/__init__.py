"""Installed-base pricing under alternative service offers, and the resulting sales opportunities."""
