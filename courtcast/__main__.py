from courtcast.cli import main

main()
