"""Credit risk analyses on the silver layer: default timing, returns, losses, risk factors and portfolio mix."""
