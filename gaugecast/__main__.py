from gaugecast.cli import main

main()
