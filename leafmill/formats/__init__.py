"""Small per-file helpers that tasks call, and the plug-in points for full format engines."""
