"""Object store hosts and root URIs referenced by the datasets."""

from leafmill.functions.paths import StorageHosts

HOSTS = StorageHosts(dfs_suffix="dfs.example.net", blob_suffix="blob.example.net")

OFFICE_ROOT = "abfss://office@kbstore.dfs.example.net/"
PDF_ROOT = "abfss://pdfs@kbstore.dfs.example.net/"
IMAGE_ROOT = "abfss://images@kbstore.dfs.example.net/"
IMAGE_URL = "https://kbstore.blob.example.net/images/"
