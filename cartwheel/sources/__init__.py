"""Inputs: landed lines and files, storage notices and load messages."""
