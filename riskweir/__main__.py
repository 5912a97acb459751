from riskweir.cli import main

main()
