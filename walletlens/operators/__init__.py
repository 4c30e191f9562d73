"""DataFrame -> DataFrame operators of the wallet-share workflow."""
